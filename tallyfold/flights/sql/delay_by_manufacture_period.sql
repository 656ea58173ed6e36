SELECT lo::INT AS bin_lo, lo::INT + 3 AS bin_hi,
       count(*) AS flights, count(*) FILTER (late) AS delayed,
       round_even(delayed / flights * 100, 0) / 100 AS delays
FROM trimmed_with_aircraft
LEFT JOIN range(1987, 2017, 3) bins(lo) ON manufacture_year > lo AND manufacture_year <= lo + 3
GROUP BY lo
