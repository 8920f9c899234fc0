-- uses: region_numbers
SELECT region AS id, kieskring AS name
FROM (SELECT DISTINCT kieskring_id, kieskring FROM staged_votes)
LEFT JOIN region_numbers USING (kieskring_id)
