SELECT (round_even(5 * (tmax - 32) / 9 * 10, 0) / 10)::DECIMAL(18, 1) AS tmax_celsius,
       count(*) AS flights, count(*) FILTER (late) AS delayed,
       round_even(delayed / flights * 100, 0) / 100 AS delays
FROM trimmed_with_weather GROUP BY 1
