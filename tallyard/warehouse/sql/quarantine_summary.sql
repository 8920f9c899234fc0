-- uses: vote_table, party_table, kieskring_table, gemeente_table, bureau_table, postcode_table
-- uses: candidate_table, region_numbers
WITH keyed AS (
    SELECT 'vote' AS table_name, [bureau_id, party_id::VARCHAR, candidate_nr::VARCHAR] AS key,
           [kieskring_id, gemeente_id, votes::VARCHAR] AS rest
    FROM vote_table
    UNION ALL SELECT 'party', [id::VARCHAR], [name] FROM party_table
    UNION ALL SELECT 'kieskring', [id::VARCHAR], [name] FROM kieskring_table
    UNION ALL SELECT 'gemeente', [id], [name] FROM gemeente_table
    UNION ALL SELECT 'bureau', [id], [location, postcode] FROM bureau_table
    UNION ALL
    SELECT 'postcode', [postcode],
           [population, round(area_m2, 4), round(x_centroid, 4), round(y_centroid, 4)]::VARCHAR[]
    FROM postcode_table
    UNION ALL
    SELECT 'candidate', [kieskring_id, party_id, candidate_nr]::VARCHAR[],
           [first_name, infix, last_name, gender, language]
    FROM candidate_table
),
carried AS (
    SELECT 'party' AS table_name, [party_id::VARCHAR] AS key, party AS name FROM staged_votes
    UNION ALL SELECT 'gemeente', [gemeente_id], gemeente FROM staged_votes
    UNION ALL
    SELECT 'kieskring', [region::VARCHAR], kieskring
    FROM staged_votes
    JOIN region_numbers USING (kieskring_id)
),
winners AS (
    SELECT table_name, key, name AS winner, 1 AS n_kept
    FROM (SELECT *, count(*) AS n FROM carried GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY n DESC, name NULLS LAST) = 1
),
per_key AS (
    SELECT table_name, key, list_count(key) < len(key) AS has_null, count(*) AS n,
           count(DISTINCT rest) AS n_different
    FROM keyed
    GROUP BY ALL
),
reasons AS (
    SELECT table_name, 'null_key' AS reason, key, n AS n_rows, NULL AS kept_name
    FROM per_key
    WHERE has_null
    UNION ALL
    SELECT table_name, 'repeat', key, n - n_different, NULL
    FROM per_key
    WHERE NOT has_null AND n > n_different
    UNION ALL
    SELECT table_name, 'conflict', key, n_different - coalesce(n_kept, 0), winner
    FROM per_key
    LEFT JOIN winners USING (table_name, key)
    WHERE NOT has_null AND n_different > 1
)
SELECT table_name, reason, array_to_string([coalesce(part, 'NA') FOR part IN key], '|') AS row_key,
       n_rows, kept_name
FROM reasons
