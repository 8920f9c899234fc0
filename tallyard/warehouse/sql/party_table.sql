SELECT DISTINCT party_id AS id, party AS name
FROM staged_votes
