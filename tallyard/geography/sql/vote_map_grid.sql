-- uses: placed_votes
SELECT *, votes / nullif(sum(votes) OVER (PARTITION BY cell_x, cell_y), 0) AS share,
       votes > 0 AND row_number() OVER (
           PARTITION BY cell_x, cell_y ORDER BY votes DESC, party_id
       ) = 1 AS is_winner
FROM (
    SELECT floor(x_centroid / 1000)::INTEGER AS cell_x, floor(y_centroid / 1000)::INTEGER AS cell_y,
           party_id, coalesce(sum(votes), 0)::BIGINT AS votes
    FROM placed_votes
    WHERE party_id IS NOT NULL AND x_centroid IS NOT NULL
    GROUP BY ALL
)
