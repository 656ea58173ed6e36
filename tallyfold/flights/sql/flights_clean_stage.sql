SELECT id, year, month, day_of_week, distance, dep_delay_new AS dep_delay, late AS is_delayed,
       coalesce(day_of_week > 5, false) AS is_weekend,
       '(' || lo || ', ' || lo + 100 || ']' AS distance_agg
FROM trimmed LEFT JOIN range(0, 2500, 100) bins(lo) ON distance > lo AND distance <= lo + 100
