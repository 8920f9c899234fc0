-- uses: regional_votes, station_places, party_table, gemeente_table, kieskring_table
-- uses: candidate_table
WITH totalled AS (
    SELECT *, sum(votes) OVER (PARTITION BY bureau_id, party_id)::BIGINT AS party_votes,
           sum(votes) OVER (PARTITION BY bureau_id)::BIGINT AS bureau_votes
    FROM regional_votes
)
SELECT kieskring_id, kieskring, gemeente_id, gemeente, bureau_id, location, postcode, party_id,
       party, candidate_nr, candidate_id, first_name, infix, last_name, gender, language, votes,
       party_votes, bureau_votes, x_centroid, y_centroid, population, area_m2
FROM totalled
LEFT JOIN station_places USING (bureau_id)
LEFT JOIN gemeente_table g(gemeente_id, gemeente) USING (gemeente_id)
LEFT JOIN kieskring_table k(region, kieskring) USING (region)
LEFT JOIN party_table p(party_id, party) USING (party_id)
LEFT JOIN candidate_table c(region) USING (region, party_id, candidate_nr)
