WITH known AS (
    SELECT bureau_id, party_id, coalesce(sum(votes), 0) AS votes
    FROM staged_votes
    WHERE bureau_id IS NOT NULL AND party_id IS NOT NULL
    GROUP BY ALL
),
stations AS (
    SELECT bureau_id, sum(votes) AS total, (SELECT list(DISTINCT party_id) FROM known) AS parties
    FROM known
    GROUP BY bureau_id
    HAVING total > 0
),
shares AS (
    SELECT bureau_id, party_id, coalesce(votes, 0) / total AS share
    FROM (SELECT bureau_id, total, unnest(parties) AS party_id FROM stations)
    LEFT JOIN known USING (bureau_id, party_id)
)
SELECT a.party_id AS party_a, b.party_id AS party_b, count(*) AS n_stations,
       if(min(a.share) < max(a.share) AND min(b.share) < max(b.share), corr(a.share, b.share), NULL)
           AS correlation
FROM shares a
JOIN shares b USING (bureau_id)
WHERE a.party_id < b.party_id
GROUP BY ALL
