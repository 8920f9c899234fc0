-- uses: placed_votes
SELECT party_id, sum(votes)::BIGINT AS votes, min(x) AS x_centre, min(y) AS y_centre,
       sqrt(sum(votes * ((x_centroid - x) ^ 2 + (y_centroid - y) ^ 2)) / sum(votes)) AS spread_m
FROM (
    SELECT *, sum(votes * x_centroid) OVER party / sum(votes) OVER party AS x,
           sum(votes * y_centroid) OVER party / sum(votes) OVER party AS y
    FROM placed_votes
    WHERE party_id IS NOT NULL AND votes > 0 AND x_centroid IS NOT NULL
    WINDOW party AS (PARTITION BY party_id)
)
GROUP BY party_id
