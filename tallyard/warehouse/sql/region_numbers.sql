-- Each staged region id that spells an integer, with that integer.
SELECT DISTINCT kieskring_id, TRY_CAST(kieskring_id AS INTEGER) AS region
FROM staged_votes
WHERE regexp_full_match(kieskring_id, '\s*[+-]?[0-9]+\s*')
