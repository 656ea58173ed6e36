SELECT tail_num, count(*) OVER tail AS flights,
       count(*) FILTER (dep_delay_new > 15) OVER tail AS delayed, id AS last_id, date AS last_date,
       dest_airport_id AS last_airport_id, dep_delay_new AS last_delay
FROM flown WHERE tail_num <> '' AND crs_dep_time IS NOT NULL AND date IS NOT NULL
WINDOW tail AS (PARTITION BY tail_num)
QUALIFY row_number() OVER (tail ORDER BY date DESC, crs_dep_time DESC, id DESC) = 1
