SELECT origin_airport_id,
       CASE WHEN snow > 0 THEN 'snow' WHEN prcp > 0 THEN 'rain' WHEN prcp = 0 THEN 'dry'
            ELSE 'unknown' END AS weather,
       count(*) AS flights, count(*) FILTER (late) AS delayed,
       round_even(delayed / flights * 100, 0) / 100 AS delays
FROM trimmed_with_weather WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2
