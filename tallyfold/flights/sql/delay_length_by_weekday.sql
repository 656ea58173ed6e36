SELECT day_of_week, crs_arr_time < crs_dep_time AS overnight, count(*) AS delayed,
       avg(dep_delay_new) AS mean_delay, quantile_cont(dep_delay_new, 0.5) AS median_delay,
       quantile_cont(dep_delay_new, 0.95) AS p95_delay, max(dep_delay_new) AS max_delay
FROM studied WHERE late AND day_of_week IS NOT NULL GROUP BY 1, 2
