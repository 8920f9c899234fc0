-- uses: measured_shapes
SELECT *
FROM measured_shapes
WHERE postcode IS NOT NULL
QUALIFY fid = min(fid) OVER (PARTITION BY postcode)
