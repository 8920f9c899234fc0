WITH totals AS (
    SELECT gemeente_id, party_id,
           coalesce(sum(votes) FILTER (candidate_nr = 22), 0)::BIGINT AS votes_now,
           coalesce(sum(sum(votes)) OVER (PARTITION BY gemeente_id), 0)::BIGINT AS n,
           votes_now / nullif(n, 0) AS share
    FROM staged_votes
    GROUP BY gemeente_id, party_id
    QUALIFY party_id IS NOT NULL AND bool_or(candidate_nr = 22)
),
targets AS (
    SELECT *, if(share BETWEEN 0 AND 1, 4 * share / (1 + 3 * share), NULL) AS p FROM totals
),
distribution AS (
    SELECT gemeente_id, party_id, k, sum(exp(
        lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(p) + (n - k) * ln(1 - p)
    )) OVER (PARTITION BY gemeente_id, party_id ORDER BY k) AS cumulative
    FROM (
        SELECT *, unnest(range(least(n, (2 * n * p + 50)::BIGINT) + 1)) AS k
        FROM targets
        WHERE p > 0 AND p < 1
    )
)
SELECT gemeente_id, party_id, votes_now, n AS total_votes, p AS p_new,
       coalesce(min(k) FILTER (cumulative >= 0.025), (n * p)::BIGINT) AS votes_low,
       coalesce(min(k) FILTER (cumulative >= 0.975), (n * p)::BIGINT) AS votes_high
FROM targets
LEFT JOIN distribution USING (gemeente_id, party_id)
GROUP BY gemeente_id, party_id, votes_now, n, p
