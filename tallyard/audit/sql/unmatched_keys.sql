-- uses: regional_votes, party_table, kieskring_table, gemeente_table, bureau_table, candidate_table
WITH lookups(lookup, has_null, matches) AS (
    SELECT 'kieskring', region IS NULL, (SELECT count(*) FROM kieskring_table WHERE id = region)
    FROM regional_votes
    UNION ALL
    SELECT 'gemeente', gemeente_id IS NULL,
           (SELECT count(*) FROM gemeente_table WHERE id = gemeente_id)
    FROM regional_votes
    UNION ALL
    SELECT 'bureau', bureau_id IS NULL, (SELECT count(*) FROM bureau_table WHERE id = bureau_id)
    FROM regional_votes
    UNION ALL
    SELECT 'party', party_id IS NULL, (SELECT count(*) FROM party_table WHERE id = party_id)
    FROM regional_votes
    UNION ALL
    SELECT 'candidate', region IS NULL OR party_id IS NULL OR candidate_nr IS NULL, (
        SELECT count(*)
        FROM candidate_table c
        WHERE c.kieskring_id = v.region AND c.party_id = v.party_id
            AND c.candidate_nr = v.candidate_nr
    )
    FROM regional_votes v
    UNION ALL
    SELECT 'postcode', postcode IS NULL,
           (SELECT count(*) FROM postcode_shapes WHERE postcode6 = postcode)
    FROM bureau_table
)
SELECT lookup, count(*) AS n_rows, count(*) FILTER (has_null) AS n_null_key,
       count(*) FILTER (NOT has_null AND matches = 0) AS n_unmatched,
       count(*) FILTER (matches = 1) AS n_single, count(*) FILTER (matches > 1) AS n_multiple
FROM lookups
GROUP BY lookup
