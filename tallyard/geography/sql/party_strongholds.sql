-- uses: vote_map_grid
WITH RECURSIVE won AS (
    SELECT * FROM vote_map_grid WHERE is_winner
),
reach(start, party_id, cell_x, cell_y) AS (
    SELECT [cell_x, cell_y], party_id, cell_x, cell_y FROM won
    UNION
    SELECT start, party_id, won.cell_x, won.cell_y
    FROM reach
    JOIN won USING (party_id)
    WHERE abs(won.cell_x - reach.cell_x) + abs(won.cell_y - reach.cell_y) = 1
)
SELECT corner[1] AS cell_x, corner[2] AS cell_y, party_id, count(*) AS n_cells,
       sum(votes)::BIGINT AS votes
FROM won
JOIN (SELECT cell_x, cell_y, min(start) AS corner FROM reach GROUP BY ALL) USING (cell_x, cell_y)
GROUP BY corner, party_id
