SELECT year, month, origin_airport_id, count(*) AS records,
       count(*) FILTER (cancelled = 1) AS cancellations, sum(dep_delay_new) AS delay_minutes
FROM (SELECT DISTINCT * EXCLUDE (fetched_at, reply_id, position) FROM downloaded_flights)
GROUP BY year, month, origin_airport_id
