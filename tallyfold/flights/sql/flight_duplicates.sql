SELECT id, first_value(id) OVER loads AS first_id, (row_number() OVER loads)::INT AS copy_number,
       content IS NOT DISTINCT FROM first_value(content) OVER loads AS identical
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (id))) AS content FROM all_flights)
WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
  AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
  AND origin_airport_id IS NOT NULL
WINDOW loads AS (
    PARTITION BY year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin_airport_id
    ORDER BY id)
QUALIFY copy_number > 1
