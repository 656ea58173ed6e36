WITH years AS (
    SELECT manufacture_year,
           count(*) AS flights, count(*) FILTER (late) AS delayed,
           round_even(delayed / flights * 100, 0) / 100 AS delays,
           row_number() OVER (ORDER BY manufacture_year IS NULL, flights DESC, manufacture_year)
           AS place
    FROM trimmed_with_aircraft GROUP BY manufacture_year
)
SELECT * EXCLUDE (place), manufacture_year IS NOT NULL AND flights > 10000 AS busy,
       if(manufacture_year IS NOT NULL AND place <= 5, place, NULL)::INT AS top_position
FROM years
