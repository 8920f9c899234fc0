-- uses: list_entries
-- XXH32 with seed 0. For x below m = 2^32, rotating left by r is x * 2^r % m + x * 2^r // m.
WITH texts AS (
    SELECT id_text, 4294967296::HUGEINT AS m,
           2654435761::HUGEINT AS p1, 2246822519::HUGEINT AS p2, 3266489917::HUGEINT AS p3,
           668265263::HUGEINT AS p4, 374761393::HUGEINT AS p5,
           [('0x' || d)::BIGINT FOR d IN regexp_extract_all(hex(encode(id_text)), '..')]::HUGEINT[]
               AS b,
           len(b) AS n,
           [b[i] + 256 * (b[i + 1] + 256 * (b[i + 2] + 256 * b[i + 3])) FOR i IN range(1, n - 2, 4)]
               AS words
    FROM (SELECT DISTINCT id_text FROM list_entries)
),
striped AS (
    SELECT *, [
        list_reduce(
            [words[i] * p2 FOR i IN range(lane, n // 16 * 4 + 1, 4)],
            lambda h, w: ((h + w) % m * 8192 % m + (h + w) % m * 8192 // m) * p1 % m,
            [(p1 + p2) % m, p2, 0, m - p1][lane]
        ) * [2, 128, 4096, 262144][lane]
        FOR lane IN range(1, 5)
    ] AS lanes
    FROM texts
),
mixed AS (
    SELECT *,
           (if(n >= 16, list_sum([x % m + x // m FOR x IN lanes]), p5) + n) % m AS h1,
           list_reduce(
               [w * p3 FOR w IN words[n // 16 * 4 + 1:]],
               lambda h, w: ((h + w) % m * 131072 % m + (h + w) % m * 131072 // m) * p4 % m, h1
           ) AS h2,
           list_reduce(
               [w * p5 FOR w IN b[n // 4 * 4 + 1:]],
               lambda h, w: ((h + w) % m * 2048 % m + (h + w) % m * 2048 // m) * p1 % m, h2
           ) AS h3
    FROM striped
)
SELECT id_text, printf('%08x', xor(h5, h5 >> 16)::BIGINT) AS candidate_id
FROM (SELECT *, xor(h3, h3 >> 15) * p2 % m AS h4, xor(h4, h4 >> 13) * p3 % m AS h5 FROM mixed)
