-- uses: first_features, site_votes
WITH located AS (
    SELECT postcode, x_centroid, y_centroid FROM first_features WHERE x_centroid IS NOT NULL
),
nearby AS (
    SELECT postcode, site, count(*) OVER (PARTITION BY postcode) AS n_sites,
           1 - sqrt((x - x_centroid) ** 2 + (y - y_centroid) ** 2) / 1000 AS weight
    FROM located
    JOIN (SELECT DISTINCT site, x, y FROM site_votes)
      ON sqrt((x - x_centroid) ** 2 + (y - y_centroid) ** 2) < 1000
),
weighted AS (
    SELECT postcode, party_id, n_sites, sum(weight * votes) AS votes
    FROM nearby
    JOIN site_votes USING (site)
    GROUP BY ALL
)
SELECT postcode, party_id, coalesce(n_sites, 0) AS n_sites,
       votes / sum(votes) OVER (PARTITION BY postcode) AS share
FROM located
LEFT JOIN weighted USING (postcode)
