-- uses: placed_votes
SELECT *, votes / nullif(sum(votes) OVER (PARTITION BY band), 0) AS share
FROM (
    SELECT CASE
               WHEN population IS NULL OR population < 0 OR area_m2 <= 0 THEN 'unknown'
               WHEN population * 1e6 < 500 * area_m2 THEN 'under_500'
               WHEN population * 1e6 < 2500 * area_m2 THEN '500_to_2500'
               WHEN population * 1e6 < 10000 * area_m2 THEN '2500_to_10000'
               ELSE '10000_up'
           END AS band,
           party_id, coalesce(sum(votes), 0)::BIGINT AS votes
    FROM placed_votes
    GROUP BY ALL
)
