-- uses: main_view
SELECT gemeente_id, bureau_id, party_id, party, last_name, votes, party_votes, bureau_votes,
       votes / nullif(party_votes, 0) AS party_share,
       votes / nullif(bureau_votes, 0) AS station_share
FROM main_view
WHERE candidate_nr = 1
