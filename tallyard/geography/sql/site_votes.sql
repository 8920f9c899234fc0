-- uses: placed_votes
SELECT postcode AS site, x_centroid AS x, y_centroid AS y, party_id, sum(votes) AS votes
FROM placed_votes
WHERE x_centroid IS NOT NULL AND party_id IS NOT NULL AND votes > 0
GROUP BY ALL
