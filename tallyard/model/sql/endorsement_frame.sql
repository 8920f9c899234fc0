-- uses: main_view
SELECT gemeente_id, bureau_id, party_id, party, candidate_nr, votes, bureau_votes, candidate_id,
       candidate_id IS NOT NULL
           AND concat_ws(' ', first_name, infix, last_name)
               IN (SELECT full_name FROM endorsed_names) AS endorsed,
       gender, first_name, infix, last_name
FROM main_view
