-- uses: site_votes
WITH sites AS (
    SELECT site, x, y, sum(votes) AS total FROM site_votes GROUP BY ALL
),
centred AS (
    SELECT site, party_id,
           coalesce(votes, 0) / total - avg(coalesce(votes, 0) / total) OVER (PARTITION BY party_id) AS z
    FROM (SELECT *, unnest((SELECT list(DISTINCT party_id) FROM site_votes)) AS party_id FROM sites)
    LEFT JOIN site_votes USING (site, party_id)
),
spread AS (
    SELECT party_id, count(*) AS n_sites, if(min(z) < max(z), avg(z * z), NULL) AS variance
    FROM centred
    GROUP BY ALL
),
pairs AS (
    SELECT a.site AS one, b.site AS other,
           floor(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) / 500)::INTEGER + 1 AS band
    FROM sites a
    JOIN sites b ON a.site < b.site AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) < 2000
),
products AS (
    SELECT a.party_id, band, count(*) AS n_pairs, avg(a.z * b.z) AS covariance
    FROM pairs
    JOIN centred a ON a.site = one
    JOIN centred b ON b.site = other AND b.party_id = a.party_id
    GROUP BY ALL
)
SELECT party_id, band, n_sites, coalesce(n_pairs, 0) AS n_pairs, covariance / variance AS morans_i
FROM (SELECT *, unnest([1, 2, 3, 4]) AS band FROM spread)
LEFT JOIN products USING (party_id, band)
