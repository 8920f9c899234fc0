SELECT kieskring_id, gemeente_id, bureau_id, party_id, candidate_nr, votes
FROM staged_votes
