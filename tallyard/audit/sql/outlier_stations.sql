WITH totals AS (
    SELECT gemeente_id, bureau_id, party_id, coalesce(sum(votes), 0) AS here
    FROM staged_votes
    WHERE bureau_id IS NOT NULL AND party_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(here) OVER (PARTITION BY gemeente_id, bureau_id) AS all_here,
           sum(here) OVER (PARTITION BY gemeente_id, party_id) - here AS rest,
           sum(here) OVER (PARTITION BY gemeente_id) - all_here AS all_rest
    FROM totals
)
SELECT gemeente_id, bureau_id, party_id, here::BIGINT AS party_votes,
       all_here::BIGINT AS station_votes, here / all_here AS share, rest / all_rest AS rest_share
FROM compared
WHERE all_here >= 100 AND all_rest >= 100
    AND 10 * abs(here * all_rest - rest * all_here) > all_here * all_rest
