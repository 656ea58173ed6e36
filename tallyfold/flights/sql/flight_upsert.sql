SELECT year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin_airport_id,
       tail_num, dest_airport_id, dep_delay_new, cancelled,
       CASE WHEN id IS NOT NULL THEN 'kept'
            WHEN count(id) OVER same_flight > 0 THEN 'updated' ELSE 'inserted' END AS action
FROM (FROM all_flights UNION ALL BY NAME FROM downloaded_flights)
WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
  AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
  AND origin_airport_id IS NOT NULL
WINDOW same_flight AS (
    PARTITION BY year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin_airport_id)
QUALIFY row_number() OVER (
    same_flight ORDER BY fetched_at DESC NULLS LAST, reply_id DESC, position DESC, id DESC) = 1
