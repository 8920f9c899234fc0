-- uses: regional_votes, candidate_table
SELECT *, votes / nullif(sum(votes) OVER (PARTITION BY kieskring_id, party_id), 0) AS share
FROM (
    SELECT region AS kieskring_id, party_id, gender, coalesce(sum(votes), 0)::BIGINT AS votes,
           coalesce(sum(votes) FILTER (candidate_nr > 1), 0)::BIGINT AS preference_votes
    FROM regional_votes
    LEFT JOIN candidate_table c(region) USING (region, party_id, candidate_nr)
    WHERE region IS NOT NULL AND party_id IS NOT NULL
    GROUP BY region, party_id, gender
)
