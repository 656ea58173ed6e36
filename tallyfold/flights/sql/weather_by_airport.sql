SELECT r.id AS weather_id, origin_airport_id, station, name, date, prcp, snow, snwd, tmax, awnd
FROM readings r JOIN airports USING (name)
