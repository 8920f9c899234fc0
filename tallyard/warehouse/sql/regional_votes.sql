-- uses: vote_table, region_numbers
SELECT *
FROM vote_table
LEFT JOIN region_numbers USING (kieskring_id)
