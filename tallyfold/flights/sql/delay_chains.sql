WITH RECURSIVE legs AS (
    SELECT *, row_number() OVER (PARTITION BY tail_num, date ORDER BY crs_dep_time) AS leg
    FROM (
        SELECT * FROM flown WHERE tail_num <> '' AND crs_dep_time IS NOT NULL AND date IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY tail_num, date, crs_dep_time)
    )
),
runs AS (
    SELECT id AS first_id, tail_num, date, origin_airport_id, dest_airport_id, 1 AS legs,
           dep_delay_new AS total_delay, leg
    FROM legs WHERE dep_delay_new > 15
    UNION ALL
    SELECT r.first_id, r.tail_num, r.date, r.origin_airport_id, n.dest_airport_id, r.legs + 1,
           r.total_delay + n.dep_delay_new, n.leg
    FROM runs r
    JOIN legs n ON n.tail_num = r.tail_num AND n.date = r.date AND n.leg = r.leg + 1
               AND n.origin_airport_id = r.dest_airport_id AND n.dep_delay_new > 15
)
SELECT * EXCLUDE (leg) FROM runs WHERE legs >= 2
QUALIFY legs = max(legs) OVER (PARTITION BY first_id)
    AND legs = max(legs) OVER (PARTITION BY tail_num, date, leg)
