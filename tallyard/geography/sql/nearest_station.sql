-- uses: measured_shapes, bureau_table
WITH sites AS (
    SELECT list((x_centroid, y_centroid)) AS points
    FROM measured_shapes
    WHERE postcode IN (SELECT postcode FROM bureau_table)
)
SELECT fid, postcode,
       sqrt(list_min([(p[1] - x_centroid) ^ 2 + (p[2] - y_centroid) ^ 2 FOR p IN points]))
           AS distance_m
FROM (SELECT *, (SELECT points FROM sites) AS points FROM measured_shapes)
