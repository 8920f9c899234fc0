-- uses: shape_points
WITH shifted AS (
    SELECT *, first(x) OVER ring AS x0, first(y) OVER ring AS y0,
           lead(x) OVER ring AS next_x, lead(y) OVER ring AS next_y
    FROM shape_points
    WINDOW ring AS (PARTITION BY fid, polygon_nr, ring_nr ORDER BY point_nr)
),
triangles AS (
    SELECT fid, polygon_nr, ring_nr,
           ((x - x0) * (next_y - y0) - (next_x - x0) * (y - y0)) / 2 AS signed_area,
           (x0 + x + next_x) / 3 AS centre_x, (y0 + y + next_y) / 3 AS centre_y
    FROM shifted
),
weighted AS (
    SELECT *, signed_area * if(ring_nr = 1, 1, -1)
              * sign(sum(signed_area) OVER (PARTITION BY fid, polygon_nr, ring_nr)) AS area
    FROM triangles
)
SELECT fid, postcode6 AS postcode, nullif(aantal_inwoners, -99997) AS population,
       coalesce(sum(area), 0) AS area_m2,
       fsum(area * centre_x) / nullif(fsum(area), 0) AS x_centroid,
       fsum(area * centre_y) / nullif(fsum(area), 0) AS y_centroid
FROM postcode_shapes
LEFT JOIN weighted USING (fid)
GROUP BY ALL
