WITH RECURSIVE moves AS MATERIALIZED (
    SELECT origin, destination FROM $successive_purchases WHERE origin != destination
), places AS MATERIALIZED (
    SELECT place, sum(arrives)::BIGINT AS moves_in, sum(1 - arrives)::BIGINT AS moves_out,
           count(*) OVER () AS n
    FROM (SELECT unnest([origin, destination]) AS place, unnest([0, 1]) AS arrives FROM moves)
    GROUP BY place
), scores(pass, place, score) AS (
    SELECT 0, place, 1 / n FROM places
    UNION ALL
    SELECT pass + 1, place,
           0.15 / n + 0.85 * (sum(if(moves_out = 0, score, 0)) OVER () / n + ifnull(inflow, 0))
    FROM scores JOIN places USING (place)
    LEFT JOIN (SELECT destination AS place, sum(score / moves_out) AS inflow
               FROM scores JOIN places USING (place) JOIN moves ON origin = place
               GROUP BY destination) USING (place)
    WHERE pass < 180
)
SELECT place AS destination_country, moves_in, moves_out, score
FROM scores JOIN places USING (place)
WHERE pass = 180
