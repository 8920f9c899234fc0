-- The address and postcode in each station label.
SELECT
    bureau,
    nullif(regexp_extract(bureau, 'Stembureau (.+) \(postcode:', 1), '') AS location,
    nullif(replace(regexp_extract(bureau, '\(postcode: (\d{4} \w{2})\)', 1), ' ', ''), '')
        AS postcode
FROM (SELECT DISTINCT bureau FROM staged_votes)
