WITH covered AS (
    SELECT origin_airport_id, date FROM airports JOIN readings USING (name)
    WHERE date BETWEEN DATE '2019-01-01' AND DATE '2020-03-31'
    UNION
    SELECT origin_airport_id, unnest([DATE '2018-12-31', DATE '2020-04-01']) FROM airports
),
gaps AS (
    SELECT origin_airport_id, date + 1 AS gap_start,
           lead(date) OVER (PARTITION BY origin_airport_id ORDER BY date) - 1 AS gap_end
    FROM covered QUALIFY gap_start <= gap_end
)
SELECT g.*, (gap_end - gap_start + 1)::INT AS days, count(f.id) AS flights
FROM gaps g
LEFT JOIN flown f ON f.origin_airport_id = g.origin_airport_id
                 AND f.date BETWEEN gap_start AND gap_end
GROUP BY ALL
