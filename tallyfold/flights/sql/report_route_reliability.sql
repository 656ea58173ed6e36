SELECT f.origin_airport_id, o.display_airport_name AS origin_airport_name,
       f.dest_airport_id, d.display_airport_name AS dest_airport_name, year, count(*) AS cnt,
       round(100 * count(*) FILTER (dep_delay_new > 0) / count(*))::INT AS reliability,
       cnt >= 10000 AS major,
       (dense_rank() OVER (PARTITION BY major ORDER BY reliability))::INT AS nb
FROM flown f
JOIN airports o ON o.origin_airport_id = f.origin_airport_id
JOIN airports d ON d.origin_airport_id = f.dest_airport_id
GROUP BY 1, 2, 3, 4, 5
