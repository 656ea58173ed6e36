WITH arrivals AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}')
                           THEN try_cast(date AS DATE) END AS date)
    FROM downloaded_weather
)
SELECT station, date, name, prcp, snow, snwd, tmax, awnd,
       CASE WHEN id IS NOT NULL THEN 'kept'
            WHEN count(id) OVER same_day > 0 THEN 'updated' ELSE 'inserted' END AS action
FROM (FROM readings UNION ALL BY NAME FROM arrivals)
WHERE station IS NOT NULL AND date IS NOT NULL
WINDOW same_day AS (PARTITION BY station, date)
QUALIFY row_number() OVER (
    same_day ORDER BY fetched_at DESC NULLS LAST, reply_id DESC, position DESC, id DESC) = 1
