-- uses: region_numbers
SELECT 'kieskring' AS dimension, kieskring AS name,
       row_number() OVER (ORDER BY min(region), kieskring)::INTEGER AS level
FROM staged_votes
LEFT JOIN region_numbers USING (kieskring_id)
WHERE kieskring IS NOT NULL
GROUP BY kieskring
UNION ALL
SELECT 'gemeente', gemeente, row_number() OVER (ORDER BY min(gemeente_id), gemeente)::INTEGER
FROM staged_votes
WHERE gemeente IS NOT NULL
GROUP BY gemeente
UNION ALL
SELECT 'party', party, row_number() OVER (ORDER BY min(party_id), party)::INTEGER
FROM staged_votes
WHERE party IS NOT NULL
GROUP BY party
