WITH totals AS (
    SELECT bureau_id, party_id, sum(votes)::BIGINT AS party_votes,
           sum(sum(votes)) OVER (PARTITION BY bureau_id)::BIGINT AS bureau_votes
    FROM staged_votes
    GROUP BY bureau_id, party_id
)
SELECT *, party_votes / nullif(bureau_votes, 0) AS share,
       CASE WHEN party_votes IS NOT NULL THEN (
           SELECT 1 + count(*)
           FROM totals other
           WHERE other.bureau_id IS NOT DISTINCT FROM t.bureau_id
               AND other.party_votes > t.party_votes
       )::INTEGER END AS party_rank
FROM totals t
