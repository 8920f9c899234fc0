-- uses: votes_per_position
WITH shown AS (
    SELECT * FROM votes_per_position WHERE party_id < 21 AND candidate_nr < 50
),
panels AS (
    SELECT party, row_number() OVER (ORDER BY min(party_id), party)::INTEGER AS panel
    FROM shown
    WHERE party IS NOT NULL
    GROUP BY party
)
SELECT party_id, candidate_nr, party, votes, if(votes > 0, log10(votes), NULL) AS log10_votes, panel
FROM shown
LEFT JOIN panels USING (party)
