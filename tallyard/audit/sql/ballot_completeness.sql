-- uses: regional_votes, candidate_table
WITH listed AS (
    SELECT DISTINCT kieskring_id AS region, party_id || '/' || candidate_nr AS box,
                    true AS is_listed
    FROM candidate_table
    WHERE party_id IS NOT NULL
),
stations AS (
    SELECT kieskring_id, bureau_id, region, count(DISTINCT box) AS n_reported,
           count(DISTINCT box) FILTER (is_listed) AS n_both,
           count(DISTINCT box) FILTER (is_listed IS NULL) AS n_unlisted,
           coalesce(sum(votes) FILTER (box IS NOT NULL AND is_listed IS NULL), 0)::BIGINT
               AS unlisted_votes
    FROM (SELECT *, party_id || '/' || candidate_nr AS box FROM regional_votes)
    LEFT JOIN listed USING (region, box)
    WHERE bureau_id IS NOT NULL
    GROUP BY ALL
)
SELECT kieskring_id, bureau_id, n_reported, coalesce(n, 0) AS n_listed,
       coalesce(n, 0) - n_both AS n_missing, n_unlisted, unlisted_votes
FROM stations
LEFT JOIN (SELECT region, count(*) AS n FROM listed GROUP BY region) USING (region)
