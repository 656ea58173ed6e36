WITH recorded AS (
    SELECT year, month, op_unique_carrier, arr_delay_new,
           [greatest(coalesce(m, 0), 0)
            FOR m IN [carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]]
           AS five
    FROM flown WHERE arr_delay_new >= 15
),
causes AS (
    SELECT *, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft', 'unexplained'])
              AS cause,
           unnest(list_append(five, greatest(arr_delay_new - list_sum(five), 0))) AS own
    FROM recorded
)
SELECT year, month, op_unique_carrier, cause, count(*) FILTER (own > 0) AS flights,
       sum(own) AS minutes,
       100 * sum(own) / sum(sum(own)) OVER (PARTITION BY year, month, op_unique_carrier) AS share
FROM causes GROUP BY 1, 2, 3, 4
