SELECT year, month, count(*) AS flights_amount,
       round(100 * count(*) FILTER (dep_delay_new > 0) / count(*))::INT AS reliability,
       count(*) FILTER (origin_airport_id IN (SELECT origin_airport_id FROM downloaded_airports))
       AS with_origin,
       count(*) FILTER (nullif(tail_num, '') IN (SELECT tail_num FROM downloaded_aircraft))
       AS with_aircraft
FROM downloaded_flights WHERE cancelled = 0 GROUP BY year, month
