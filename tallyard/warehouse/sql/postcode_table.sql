-- uses: measured_shapes
SELECT postcode, population, area_m2, x_centroid, y_centroid
FROM measured_shapes
