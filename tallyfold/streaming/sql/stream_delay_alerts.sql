SELECT f.id, date, origin_airport_id, display_airport_name AS airport_name,
       dep_delay_new AS dep_delay, prcp, snow, tmax
FROM flown f
LEFT JOIN airports USING (origin_airport_id)
LEFT JOIN airport_days USING (origin_airport_id, date)
WHERE dep_delay_new > 15
