-- uses: vote_preview, analysis_extract, votes_per_position, position_profile, votes_per_party
SELECT report, count(r.report) AS n_rows, count(DISTINCT party) AS n_parties,
       sum(votes)::BIGINT AS votes
FROM unnest([
    'vote_preview', 'analysis_extract', 'votes_per_position', 'position_profile', 'votes_per_party'
]) names(report)
LEFT JOIN (
    SELECT 'vote_preview' AS report, name AS party, votes FROM vote_preview
    UNION ALL SELECT 'analysis_extract', party, votes FROM analysis_extract
    UNION ALL SELECT 'votes_per_position', party, votes FROM votes_per_position
    UNION ALL SELECT 'position_profile', party, votes FROM position_profile
    UNION ALL SELECT 'votes_per_party', party, votes FROM votes_per_party
) r USING (report)
GROUP BY ALL
