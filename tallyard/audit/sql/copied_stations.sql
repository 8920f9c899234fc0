WITH stations AS (
    SELECT bureau_id, list_sort(list(DISTINCT [party_id, candidate_nr, votes]::VARCHAR)) AS result
    FROM staged_votes
    WHERE bureau_id IS NOT NULL
    GROUP BY bureau_id
    HAVING sum(votes) > 0
)
SELECT bureau_id, min(bureau_id) OVER copies AS first_bureau_id, count(*) OVER copies AS group_size
FROM stations
WINDOW copies AS (PARTITION BY result)
QUALIFY group_size > 1
