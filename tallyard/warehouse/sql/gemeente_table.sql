SELECT DISTINCT gemeente_id AS id, gemeente AS name
FROM staged_votes
