WITH areas AS (
    SELECT 'nation' AS level, NULL AS gemeente_id, party_id, votes FROM staged_votes
    UNION ALL
    SELECT 'gemeente', gemeente_id, party_id, votes FROM staged_votes
),
totals AS (
    SELECT level, gemeente_id, party_id, sum(votes)::BIGINT AS votes,
           150 * sum(votes) >= sum(sum(votes)) OVER (PARTITION BY level, gemeente_id) AS qualifies
    FROM areas
    WHERE party_id IS NOT NULL
    GROUP BY level, gemeente_id, party_id
    HAVING sum(votes) > 0
),
claims AS (
    SELECT *, row_number() OVER (
        PARTITION BY level, gemeente_id
        ORDER BY qualifies DESC, votes::HUGEINT * 1000000 // divisor DESC, party_id
    ) AS place
    FROM (SELECT *, unnest(range(1, 151)) AS divisor FROM totals)
)
SELECT level, gemeente_id, party_id, votes, count_if(qualifies AND place <= 150)::INTEGER AS seats
FROM claims
GROUP BY ALL
