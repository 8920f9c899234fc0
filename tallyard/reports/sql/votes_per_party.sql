-- uses: party_table
SELECT party_id, p.name AS party, sum(votes)::BIGINT AS votes
FROM staged_votes
LEFT JOIN party_table p ON p.id = party_id
GROUP BY party_id, p.name
ORDER BY party_id DESC NULLS LAST
