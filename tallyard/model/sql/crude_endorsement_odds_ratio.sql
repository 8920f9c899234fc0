-- uses: model_rows
SELECT a AS endorsed_votes, a + b AS endorsed_trials, c AS other_votes, c + d AS other_trials,
       if(least(a, b, c, d) > 0, (a / b) / (c / d), NULL) AS odds_ratio,
       ln(odds_ratio) AS effect,
       if(least(a, b, c, d) > 0, sqrt(1 / a + 1 / b + 1 / c + 1 / d), NULL) AS std_error
FROM (
    SELECT coalesce(sum(votes) FILTER (endorsed), 0)::BIGINT AS a,
           coalesce(sum(bureau_votes - votes) FILTER (endorsed), 0)::BIGINT AS b,
           coalesce(sum(votes) FILTER (NOT endorsed), 0)::BIGINT AS c,
           coalesce(sum(bureau_votes - votes) FILTER (NOT endorsed), 0)::BIGINT AS d
    FROM model_rows
)
