WITH measured AS (
    SELECT 'dep_delay' AS measure, op_unique_carrier, dep_delay_new AS value FROM studied
    UNION ALL SELECT 'distance', op_unique_carrier, distance FROM studied
),
cutoffs AS (SELECT measure, quantile_cont(value, 0.95) AS cutoff FROM measured GROUP BY measure)
SELECT measure, op_unique_carrier, cutoff, count(*) FILTER (value <= cutoff) AS kept,
       count(*) FILTER (value > cutoff) AS dropped, count(*) FILTER (value IS NULL) AS missing,
       avg(value) FILTER (value <= cutoff) AS mean_kept
FROM measured JOIN cutoffs USING (measure) GROUP BY 1, 2, 3
