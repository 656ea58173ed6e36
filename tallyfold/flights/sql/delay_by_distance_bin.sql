SELECT lo::INT AS bin_lo, lo::INT + 100 AS bin_hi, count(id) AS flights,
       count(*) FILTER (late) AS delayed,
       if(flights = 0, 0, round_even(delayed / flights * 100, 0) / 100) AS delays,
       round_even(avg(distance), 0) AS mean_distance
FROM range(0, 2500, 100) bins(lo) LEFT JOIN trimmed ON distance > lo AND distance <= lo + 100
GROUP BY lo
