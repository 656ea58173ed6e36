WITH measured AS (
    SELECT 'dep_delay' AS measure, dep_delay_new AS value FROM studied
    UNION ALL SELECT 'distance', distance FROM studied
    UNION ALL VALUES ('dep_delay', NULL), ('distance', NULL)
)
SELECT measure, count(value) AS n,
       round_even(avg(value) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(value) * 100, 0) / 100 AS std,
       round_even(min(value) * 100, 0) / 100 AS min,
       round_even(quantile_cont(value, 0.1) * 100, 0) / 100 AS p10,
       round_even(quantile_cont(value, 0.25) * 100, 0) / 100 AS p25,
       round_even(quantile_cont(value, 0.5) * 100, 0) / 100 AS p50,
       round_even(quantile_cont(value, 0.75) * 100, 0) / 100 AS p75,
       round_even(quantile_cont(value, 0.9) * 100, 0) / 100 AS p90,
       round_even(quantile_cont(value, 0.95) * 100, 0) / 100 AS p95,
       round_even(quantile_cont(value, 0.99) * 100, 0) / 100 AS p99,
       round_even(max(value) * 100, 0) / 100 AS max
FROM measured GROUP BY measure
