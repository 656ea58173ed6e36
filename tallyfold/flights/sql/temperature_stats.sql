SELECT count(tmax) AS n,
       round_even(avg(tmax) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(tmax) * 100, 0) / 100 AS std,
       round_even(min(tmax) * 100, 0) / 100 AS min,
       round_even(quantile_cont(tmax, 0.1) * 100, 0) / 100 AS p10,
       round_even(quantile_cont(tmax, 0.25) * 100, 0) / 100 AS p25,
       round_even(quantile_cont(tmax, 0.5) * 100, 0) / 100 AS p50,
       round_even(quantile_cont(tmax, 0.75) * 100, 0) / 100 AS p75,
       round_even(quantile_cont(tmax, 0.9) * 100, 0) / 100 AS p90,
       round_even(quantile_cont(tmax, 0.95) * 100, 0) / 100 AS p95,
       round_even(quantile_cont(tmax, 0.99) * 100, 0) / 100 AS p99,
       round_even(max(tmax) * 100, 0) / 100 AS max
FROM trimmed_with_weather
