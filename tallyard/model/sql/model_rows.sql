-- uses: endorsement_frame
SELECT *
FROM endorsement_frame
WHERE party IS NOT NULL AND candidate_nr IS NOT NULL
    AND bureau_votes > 0 AND votes BETWEEN 0 AND bureau_votes
