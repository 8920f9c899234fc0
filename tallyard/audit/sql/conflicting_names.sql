-- uses: region_numbers
WITH names(dimension, id, name) AS (
    SELECT 'party', party_id::VARCHAR, party FROM staged_votes
    UNION ALL SELECT 'gemeente', gemeente_id, gemeente FROM staged_votes
    UNION ALL SELECT 'bureau', bureau_id, bureau FROM staged_votes
    UNION ALL
    SELECT 'kieskring', region::VARCHAR, kieskring
    FROM staged_votes
    JOIN region_numbers USING (kieskring_id)
)
SELECT dimension, id, name, count(*) AS n_rows,
       count(*) OVER (PARTITION BY dimension, id) AS n_names
FROM names
WHERE id IS NOT NULL
GROUP BY dimension, id, name
QUALIFY n_names > 1
