SELECT gemeente_id, bureau_id, sha256('audit:' || bureau_id) AS ticket,
       row_number() OVER (PARTITION BY gemeente_id ORDER BY ticket)::INTEGER AS draw_nr,
       count(*) OVER (PARTITION BY gemeente_id) AS n_stations,
       coalesce(sum(votes), 0)::BIGINT AS votes
FROM staged_votes
WHERE bureau_id IS NOT NULL
GROUP BY gemeente_id, bureau_id
QUALIFY draw_nr <= ceil(n_stations / 20)
