-- uses: regional_votes
WITH levels AS (
    SELECT 'gemeente' AS level, region, gemeente_id, party_id, votes FROM regional_votes
    UNION ALL
    SELECT 'kieskring', region, NULL, party_id, votes FROM regional_votes
    UNION ALL
    SELECT 'nation', NULL, NULL, party_id, votes FROM regional_votes
),
totals AS (
    SELECT level, region AS kieskring_id, gemeente_id, party_id,
           coalesce(sum(votes), 0)::BIGINT AS votes
    FROM levels
    GROUP BY ALL
)
SELECT *,
       votes / nullif(sum(votes) OVER (PARTITION BY level, kieskring_id, gemeente_id), 0) AS share
FROM totals
