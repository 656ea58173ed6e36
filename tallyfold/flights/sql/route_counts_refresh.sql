SELECT year, origin_airport_id, dest_airport_id, count(*) AS cnt,
       count(*) FILTER (dep_delay_new > 0) AS delays, count(reply_id) AS added
FROM (FROM all_flights UNION ALL BY NAME FROM downloaded_flights)
WHERE cancelled = 0
GROUP BY year, origin_airport_id, dest_airport_id
