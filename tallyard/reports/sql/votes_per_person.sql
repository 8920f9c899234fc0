-- uses: regional_votes, candidate_table
SELECT *, rank() OVER (PARTITION BY party_id ORDER BY votes DESC)::INTEGER AS party_rank
FROM (
    SELECT party_id, first_name, infix, last_name, candidate_id,
           coalesce(sum(votes), 0)::BIGINT AS votes, count(DISTINCT region)::INTEGER AS n_regions,
           min(candidate_nr) AS best_position, max(candidate_nr) AS worst_position
    FROM regional_votes
    JOIN candidate_table c(region) USING (region, party_id, candidate_nr)
    GROUP BY ALL
)
