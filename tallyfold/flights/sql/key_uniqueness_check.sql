WITH keys AS (
    SELECT 'airport_list' AS table_name, origin_airport_id IS NOT NULL AS whole, count(*) AS n
    FROM airport_list GROUP BY origin_airport_id
    UNION ALL
    SELECT 'aircraft', tail_num IS NOT NULL, count(*) FROM aircraft GROUP BY tail_num
    UNION ALL
    SELECT 'airport_weather', name IS NOT NULL AND date IS NOT NULL, count(*)
    FROM airport_weather GROUP BY name, date
    UNION ALL
    SELECT 'salaries', to_date IS NOT NULL, count(*) FROM salaries GROUP BY emp_no, to_date
    UNION ALL
    SELECT 'flight', year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
             AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
             AND origin_airport_id IS NOT NULL, count(*)
    FROM flight
    GROUP BY year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin_airport_id
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (whole) AS distinct_keys, count(*) FILTER (whole AND n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (whole), 0) AS most_rows, repeated_keys = 0 AS is_unique
FROM unnest(['airport_list', 'aircraft', 'airport_weather', 'salaries', 'flight']) names(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
