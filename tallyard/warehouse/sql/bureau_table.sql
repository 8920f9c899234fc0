-- uses: station_labels
SELECT bureau_id AS id, location, postcode
FROM (SELECT DISTINCT bureau_id, bureau FROM staged_votes)
LEFT JOIN station_labels USING (bureau)
