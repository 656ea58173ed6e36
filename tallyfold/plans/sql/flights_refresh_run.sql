WITH merged_flights AS (
    FROM (FROM all_flights UNION ALL BY NAME FROM downloaded_flights)
    WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
      AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
      AND origin_airport_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, month, day_of_month, op_unique_carrier, op_carrier_fl_num,
                     origin_airport_id
        ORDER BY fetched_at DESC NULLS LAST, reply_id DESC, position DESC, id DESC) = 1
),
merged_weather AS (
    FROM (
        FROM readings UNION ALL BY NAME
        SELECT * REPLACE (CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}')
                               THEN try_cast(date AS DATE) END AS date)
        FROM downloaded_weather
    )
    WHERE station IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station, date
        ORDER BY fetched_at DESC NULLS LAST, reply_id DESC, position DESC, id DESC) = 1
),
covered_days AS (
    SELECT DISTINCT origin_airport_id, year(date) AS year, month(date) AS month,
                    day(date) AS day_of_month, true AS covered
    FROM airports JOIN merged_weather USING (name)
)
SELECT year, month, count(*) AS flights_amount,
       round(100 * count(*) FILTER (dep_delay_new > 0) / count(*))::INT AS reliability,
       count(*) FILTER (in_study) AS studied,
       count(*) FILTER (in_study AND dep_delay_new > 15) AS delayed,
       count(*) FILTER (in_study AND tail_num IN (
           SELECT tail_num FROM aircraft WHERE manufacture_year IS NOT NULL)) AS with_aircraft,
       count(*) FILTER (in_study AND covered) AS with_weather
FROM (SELECT *, year <> 2020 AND distance <= 2475 AS in_study FROM merged_flights)
LEFT JOIN covered_days USING (origin_airport_id, year, month, day_of_month)
WHERE cancelled = 0 GROUP BY year, month
