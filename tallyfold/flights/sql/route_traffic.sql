SELECT *, (row_number() OVER (ORDER BY flights DESC, origin_airport_id, dest_airport_id))::INT
          AS position
FROM route_rates
