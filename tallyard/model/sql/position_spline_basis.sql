-- uses: position_spline_knots, main_view
WITH positions AS (
    SELECT candidate_nr, (SELECT list_sort(list(DISTINCT knot)) FROM position_spline_knots) AS knots
    FROM (SELECT DISTINCT candidate_nr FROM main_view WHERE candidate_nr IS NOT NULL)
),
features AS (
    SELECT candidate_nr, (candidate_nr - knots[1]) / (knots[-1] - knots[1]) AS x,
           [(knot - knots[1]) / (knots[-1] - knots[1]) FOR knot IN knots[:-2]] AS scaled,
           [greatest(x - knot, 0) ^ 3 / (1 - knot) FOR knot IN scaled] AS cubes,
           [x] || [term - cubes[-1] FOR term IN cubes[:-2]] AS terms
    FROM positions
    WHERE len(knots) > 1
)
SELECT candidate_nr, generate_subscripts(terms, 1)::INTEGER AS feature_nr, unnest(terms) AS value
FROM features
