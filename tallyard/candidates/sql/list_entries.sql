-- The distinct entries of the candidate overview that have a first name and a position.
WITH entries(region, party, nr, first_name, infix, last_name, gender, language) AS (
    SELECT DISTINCT nullif(nullif(COLUMNS(*), ''), 'NA')
    FROM (
        SELECT kieskring, politieke_groepering, nr, roepnaam, tussenvoegsel, achternaam, geslacht,
               taal
        FROM candidate_lists
    )
)
SELECT *, TRY_CAST(nr AS INTEGER) AS candidate_nr,
       concat_ws(' ', first_name, coalesce(infix, 'NA'), coalesce(last_name, 'NA')) AS id_text
FROM entries
WHERE first_name IS NOT NULL
    AND regexp_full_match(nr, '\s*[+-]?[0-9]+\s*')
    AND TRY_CAST(nr AS INTEGER) >= 1
