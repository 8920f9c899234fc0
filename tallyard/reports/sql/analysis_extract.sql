-- uses: main_view
SELECT bureau_id, gemeente, party, candidate_nr, candidate_id, first_name, infix, last_name, gender,
       votes, party_votes, bureau_votes, x_centroid, y_centroid
FROM main_view
ORDER BY bureau_id, party_id, candidate_nr
