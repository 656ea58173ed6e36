WITH ends AS (
    SELECT 'origin' AS role, origin_airport_id AS airport_id FROM trimmed
    UNION ALL SELECT 'destination', dest_airport_id FROM trimmed
)
SELECT role, airport_id, display_airport_name, origin_city_name, count(*) AS flights,
       (row_number() OVER (PARTITION BY role ORDER BY flights DESC, airport_id))::INT AS position
FROM ends LEFT JOIN airports ON origin_airport_id = airport_id
WHERE airport_id IS NOT NULL GROUP BY 1, 2, 3, 4
