-- uses: model_rows
SELECT party, candidate_nr, endorsed,
       (dense_rank() OVER (ORDER BY party) - 1)::INTEGER AS party_level,
       count(*) AS n_rows, sum(votes)::BIGINT AS votes, sum(bureau_votes)::BIGINT AS trials,
       sum(votes) / sum(bureau_votes) AS share
FROM model_rows
GROUP BY party, candidate_nr, endorsed
