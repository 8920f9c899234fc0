-- uses: main_view
SELECT unnest([0, 20, 40, 60, 80, 100]) AS percent, round(unnest(knots), 2) AS knot
FROM (
    SELECT quantile_cont(candidate_nr::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS knots FROM main_view
)
