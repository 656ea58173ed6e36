SELECT id, 'bad_date' AS rule FROM all_flights WHERE date IS NULL
UNION ALL
SELECT id, 'bad_weekday' FROM all_flights WHERE isodow(date) <> coalesce(day_of_week, 0)
UNION ALL
SELECT id, 'bad_cancelled' FROM all_flights WHERE (cancelled IN (0, 1)) IS NOT TRUE
UNION ALL
SELECT id, 'bad_delay' FROM flown WHERE (dep_delay_new >= 0) IS NOT TRUE
UNION ALL
SELECT id, 'bad_distance' FROM all_flights WHERE (distance > 0) IS NOT TRUE
UNION ALL
SELECT id, 'unknown_origin' FROM flight ANTI JOIN airport_list USING (origin_airport_id)
UNION ALL
SELECT id, 'unknown_dest'
FROM flight f ANTI JOIN airport_list a ON a.origin_airport_id = f.dest_airport_id
UNION ALL
SELECT id, 'unknown_aircraft' FROM flown ANTI JOIN aircraft USING (tail_num)
