SELECT id, tail_num, manufacture_year, '(' || lo || ', ' || lo + 3 || ']' AS manufacture_year_agg
FROM trimmed_with_aircraft
LEFT JOIN range(1987, 2017, 3) bins(lo) ON manufacture_year > lo AND manufacture_year <= lo + 3
