-- uses: list_entries, person_ids, party_table
WITH offers AS (
    SELECT *, unnest(range(1, 21))::INTEGER AS kieskring_id FROM list_entries
),
taken AS (
    SELECT * FROM offers WHERE region = 'alle'
    UNION ALL
    SELECT *
    FROM offers o
    WHERE region = kieskring_id::VARCHAR AND NOT EXISTS (
        FROM list_entries e
        WHERE e.region = 'alle' AND e.party IS NOT DISTINCT FROM o.party
            AND e.candidate_nr = o.candidate_nr
    )
)
SELECT kieskring_id, p.id AS party_id, candidate_nr, candidate_id, first_name, infix, last_name,
       gender, language
FROM taken
JOIN person_ids USING (id_text)
LEFT JOIN party_table p ON p.name IS NOT DISTINCT FROM taken.party
