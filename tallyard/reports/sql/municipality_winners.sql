WITH totals AS (
    SELECT gemeente_id, party_id, sum(votes)::BIGINT AS party_votes,
           sum(sum(votes)) OVER (PARTITION BY gemeente_id)::BIGINT AS total
    FROM staged_votes
    WHERE party_id IS NOT NULL
    GROUP BY gemeente_id, party_id
    HAVING sum(votes) > 0
)
SELECT gemeente_id, total AS votes,
       list(party_id ORDER BY party_votes DESC, party_id)[1] AS winner_id,
       list(party_id ORDER BY party_votes DESC, party_id)[2] AS runner_up_id,
       max(party_votes) / total AS winner_share,
       max(party_votes) - coalesce(list(party_votes ORDER BY party_votes DESC)[2], 0) AS margin,
       1 / sum((party_votes / total) ^ 2) AS effective_parties
FROM totals
GROUP BY gemeente_id, total
