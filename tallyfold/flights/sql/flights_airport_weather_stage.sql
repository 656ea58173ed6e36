SELECT f.id, date, o.display_airport_name AS origin_airport_name, o.origin_city_name,
       d.display_airport_name AS dest_airport_name, d.origin_city_name AS destination_city_name,
       station, prcp, snow, snwd, tmax, awnd
FROM trimmed_with_weather f
LEFT JOIN airports o ON o.origin_airport_id = f.origin_airport_id
LEFT JOIN airports d ON d.origin_airport_id = f.dest_airport_id
