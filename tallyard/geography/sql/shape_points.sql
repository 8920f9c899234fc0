-- Every stored point of every readable geometry. Each byte offset is first read as an integer, a
-- double and a header in both byte orders; a walk through the geometry then picks the true ones.
WITH RECURSIVE bytes AS (
    SELECT fid, generate_subscripts(digits, 1) - 1 AS pos, ('0x' || unnest(digits))::BIGINT AS byte
    FROM (SELECT fid, regexp_extract_all(hex(geom), '..') AS digits FROM postcode_shapes)
),
quads AS (
    SELECT *, lead(byte, 1) OVER w AS b, lead(byte, 2) OVER w AS c, lead(byte, 3) OVER w AS d
    FROM bytes
    WINDOW w AS (PARTITION BY fid ORDER BY pos)
),
words AS (
    SELECT fid, pos, byte, 0 AS byte_order, ((byte * 256 + b) * 256 + c) * 256 + d AS word
    FROM quads
    UNION ALL
    SELECT fid, pos, byte, 1, ((d * 256 + c) * 256 + b) * 256 + byte
    FROM quads
),
readings AS MATERIALIZED (
    SELECT *, lead(word, 1) OVER w AS kind, lead(word, 5) OVER w AS size,
           if(byte_order = 0, word, lead(word, 4) OVER w) AS high,
           if(byte_order = 1, word, lead(word, 4) OVER w) AS low
    FROM words
    WINDOW w AS (PARTITION BY fid, byte_order ORDER BY pos)
),
headers AS MATERIALIZED (
    SELECT fid, pos, byte_order, kind, size FROM readings WHERE byte = byte_order AND kind IN (3, 6)
),
-- Each step passes one polygon header or one ring; pos is where the next begins.
walk(fid, pos, byte_order, polygon_nr, n_polygons, ring_nr, n_rings, n_points) AS (
    SELECT fid, pos + if(kind = 6, 9, 0), byte_order, 0, if(kind = 6, size, 1), 0, 0::BIGINT,
           0::BIGINT
    FROM (SELECT fid, 8 + [0, 32, 48, 48, 64][byte // 2 % 8 + 1] AS pos FROM bytes WHERE pos = 3)
    JOIN headers USING (fid, pos)
    UNION ALL
    (
        SELECT fid, pos + 9, headers.byte_order, polygon_nr + 1, n_polygons, 0, size, 0
        FROM walk
        JOIN headers USING (fid, pos)
        WHERE ring_nr = n_rings AND polygon_nr < n_polygons AND kind = 3
        UNION ALL
        SELECT fid, pos + 4 + 16 * word, byte_order, polygon_nr, n_polygons, ring_nr + 1, n_rings,
               word
        FROM walk
        JOIN readings USING (fid, pos, byte_order)
        WHERE ring_nr < n_rings
    )
),
readable AS (
    SELECT fid
    FROM walk
    JOIN (SELECT fid, octet_length(geom) AS n_bytes FROM postcode_shapes) USING (fid)
    WHERE polygon_nr = n_polygons AND ring_nr = n_rings AND pos <= n_bytes
),
numbers AS MATERIALIZED (
    SELECT fid, polygon_nr, ring_nr, byte_order, n, pos - 16 * n_points + 8 * n AS pos
    FROM (SELECT *, unnest(range(2 * n_points)) AS n FROM walk SEMI JOIN readable USING (fid))
),
doubles AS (
    SELECT fid, polygon_nr, ring_nr, n,
           if(high >> 31 = 1, -1, 1)
           * (sign(high >> 20 & 2047) + ((high & 1048575) + low / 2 ^ 32) / 2 ^ 20)
           * 2 ^ (greatest(high >> 20 & 2047, 1) - 1023) AS value
    FROM numbers
    JOIN readings USING (fid, pos, byte_order)
)
SELECT fid, polygon_nr, ring_nr, (n // 2 + 1)::INTEGER AS point_nr,
       arg_min(value, n) AS x, arg_max(value, n) AS y
FROM doubles
GROUP BY ALL
