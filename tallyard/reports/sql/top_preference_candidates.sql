WITH totals AS (
    SELECT gemeente_id, party_id, candidate_nr, coalesce(sum(votes), 0)::BIGINT AS votes
    FROM staged_votes
    GROUP BY ALL
),
shares AS (
    SELECT *, votes / nullif(sum(votes) OVER (PARTITION BY gemeente_id), 0) AS local_share,
           sum(votes) OVER (PARTITION BY party_id, candidate_nr) / nullif(sum(votes) OVER (), 0)
               AS national_share
    FROM totals
)
SELECT gemeente_id,
       row_number() OVER (
           PARTITION BY gemeente_id ORDER BY votes DESC, party_id, candidate_nr
       )::INTEGER AS place,
       party_id, candidate_nr, votes, local_share, national_share,
       local_share / nullif(national_share, 0) AS lift
FROM shares
WHERE party_id IS NOT NULL AND candidate_nr > 1 AND votes > 0
QUALIFY place <= 3
