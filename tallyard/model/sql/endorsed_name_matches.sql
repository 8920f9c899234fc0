-- uses: endorsement_frame
SELECT full_name,
       ['unmatched', 'unique', 'ambiguous'][least(count(DISTINCT party_id), 2) + 1] AS status,
       count(endorsed) AS n_rows, count(DISTINCT party_id) AS n_parties,
       count(DISTINCT party_id || '/' || candidate_nr) AS n_positions,
       coalesce(sum(votes), 0)::BIGINT AS votes
FROM (SELECT DISTINCT full_name FROM endorsed_names)
LEFT JOIN endorsement_frame ON endorsed AND full_name = concat_ws(' ', first_name, infix, last_name)
GROUP BY full_name
