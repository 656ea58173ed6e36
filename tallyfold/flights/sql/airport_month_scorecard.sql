WITH placed AS (
    SELECT *, if(cancelled = 0, dep_delay_new, NULL) AS delay,
           avg(delay) OVER (PARTITION BY year, month) AS network_delay
    FROM all_flights WHERE year IS NOT NULL AND month IS NOT NULL AND origin_airport_id IS NOT NULL
)
SELECT year, month, origin_airport_id, display_airport_name AS airport_name, count(*) AS scheduled,
       count(*) FILTER (cancelled = 1) AS cancellations,
       count(DISTINCT dest_airport_id) AS destinations,
       100 * scheduled / sum(scheduled) OVER (PARTITION BY year, month) AS traffic_share,
       (dense_rank() OVER (PARTITION BY year, month ORDER BY scheduled DESC))::INT AS traffic_rank,
       avg(delay) AS mean_delay, quantile_cont(delay, 0.95) AS p95_delay,
       100 * mean_delay / nullif(any_value(network_delay), 0) AS delay_index
FROM placed LEFT JOIN airports USING (origin_airport_id) GROUP BY 1, 2, 3, 4
