-- uses: seat_allocation, regional_votes, candidate_table
WITH won AS (
    SELECT party_id, seats, sum(votes) OVER () / 150 AS quota
    FROM seat_allocation
    WHERE level = 'nation'
),
slots AS (
    SELECT DISTINCT kieskring_id AS region, party_id, candidate_nr,
           nullif(nfc_normalize(trim(first_name, ' ')), '') AS first_name,
           nullif(nfc_normalize(trim(infix, ' ')), '') AS infix,
           nullif(nfc_normalize(trim(last_name, ' ')), '') AS last_name
    FROM candidate_table
),
people AS (
    SELECT party_id, first_name, infix, last_name, coalesce(sum(votes), 0)::BIGINT AS votes,
           min(candidate_nr) AS best_position
    FROM regional_votes
    JOIN slots USING (region, party_id, candidate_nr)
    GROUP BY ALL
),
listed AS (
    SELECT *, row_number() OVER (
        PARTITION BY party_id ORDER BY best_position, votes DESC, first_name, infix, last_name
    ) AS list_nr
    FROM people
)
SELECT party_id,
       row_number() OVER (
           PARTITION BY party_id ORDER BY if(votes > quota / 4, votes, 0) DESC, list_nr
       )::INTEGER AS seat_nr,
       first_name, infix, last_name, best_position, votes, list_nr > seats AS by_preference
FROM listed
JOIN won USING (party_id)
QUALIFY seat_nr <= seats
