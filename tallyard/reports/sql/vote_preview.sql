-- uses: vote_table, party_table
SELECT v.*, p.name
FROM vote_table v
LEFT JOIN party_table p ON p.id = v.party_id
ORDER BY bureau_id, party_id, candidate_nr, votes, name, gemeente_id, kieskring_id
LIMIT 100
