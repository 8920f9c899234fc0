-- uses: party_table
SELECT party_id, candidate_nr, sum(votes)::BIGINT AS votes, p.name AS party
FROM staged_votes
LEFT JOIN party_table p ON p.id = party_id
GROUP BY party_id, candidate_nr, p.name
ORDER BY party_id, candidate_nr
