SELECT origin_airport_id,
       (row_number() OVER (PARTITION BY origin_airport_id ORDER BY dep_delay_new DESC, id))::INT
       AS position,
       id, dest_airport_id, tail_num, dep_delay_new AS dep_delay
FROM studied WHERE origin_airport_id IS NOT NULL AND dep_delay_new IS NOT NULL
QUALIFY position <= 5
