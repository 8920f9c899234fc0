-- uses: station_labels, first_features
SELECT bureau_id, party_id, votes, postcode, population, area_m2, x_centroid, y_centroid
FROM staged_votes
LEFT JOIN station_labels USING (bureau)
LEFT JOIN first_features USING (postcode)
