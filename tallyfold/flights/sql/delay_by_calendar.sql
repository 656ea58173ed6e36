WITH bucketed AS (
    SELECT 'overall' AS breakdown, 0 AS bucket, 'All flights' AS label, late FROM studied
    UNION ALL
    SELECT 'month', month, monthname(try(make_date(2001, month, 1))), late FROM studied
    UNION ALL
    -- 1 January 2001 was a Monday.
    SELECT 'weekday', day_of_week,
           if(day_of_week <= 7, dayname(try(make_date(2001, 1, day_of_week))), NULL), late
    FROM studied
    UNION ALL
    SELECT 'weekend', if(day_of_week > 5, 1, 0), if(day_of_week > 5, 'Weekend', 'Other days'), late
    FROM studied
)
SELECT breakdown, bucket, coalesce(label, bucket::VARCHAR) AS label,
       count(*) AS flights, count(*) FILTER (late) AS delayed,
       round_even(delayed / flights * 100, 0) / 100 AS delays, 1 - delays AS on_time
FROM bucketed WHERE bucket IS NOT NULL GROUP BY 1, 2, 3
