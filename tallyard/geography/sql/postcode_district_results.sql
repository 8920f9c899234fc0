-- uses: first_features, placed_votes
WITH land AS (
    SELECT left(postcode, 4) AS district, count(*) AS n_postcodes,
           sum(population) FILTER (population >= 0) AS inhabitants, sum(area_m2) AS area_m2
    FROM first_features
    GROUP BY district
),
ballots AS (
    SELECT left(postcode, 4) AS district, count(DISTINCT bureau_id) AS n_stations,
           sum(votes) AS total
    FROM placed_votes
    WHERE postcode IS NOT NULL
    GROUP BY district
)
SELECT district, coalesce(n_postcodes, 0) AS n_postcodes,
       coalesce(inhabitants, 0)::BIGINT AS population, coalesce(area_m2, 0) AS area_m2,
       coalesce(n_stations, 0) AS n_stations, coalesce(total, 0)::BIGINT AS votes,
       coalesce(total, 0) / nullif(inhabitants, 0) AS votes_per_inhabitant
FROM land
FULL JOIN ballots USING (district)
