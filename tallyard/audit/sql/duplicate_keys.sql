-- uses: vote_table, party_table, kieskring_table, gemeente_table, bureau_table, candidate_table
WITH keyed AS (
    SELECT 'vote' AS table_name, party_id || '/' || candidate_nr || '/' || bureau_id AS key
    FROM vote_table
    UNION ALL
    SELECT 'candidate', kieskring_id || '/' || party_id || '/' || candidate_nr FROM candidate_table
    UNION ALL SELECT 'postcode', postcode6 FROM postcode_shapes
    UNION ALL SELECT 'party', id::VARCHAR FROM party_table
    UNION ALL SELECT 'kieskring', id::VARCHAR FROM kieskring_table
    UNION ALL SELECT 'gemeente', id FROM gemeente_table
    UNION ALL SELECT 'bureau', id FROM bureau_table
)
SELECT table_name, count(*) AS n_rows, count(*) - count(key) AS n_null_key,
       count(DISTINCT key) FILTER (n > 1) AS n_repeated_keys,
       count(key) - count(DISTINCT key) AS n_surplus_rows
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS n FROM keyed)
GROUP BY table_name
