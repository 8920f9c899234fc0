-- uses: bureau_table, postcode_table
SELECT id AS bureau_id, location, postcode, x_centroid, y_centroid, population, area_m2
FROM bureau_table
LEFT JOIN postcode_table USING (postcode)
