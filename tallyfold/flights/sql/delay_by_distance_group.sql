SELECT distance_group, min(distance) AS distance_min, max(distance) AS distance_max,
       count(*) AS flights, count(*) FILTER (late) AS delayed,
       round_even(delayed / flights * 100, 0) / 100 AS delays
FROM trimmed GROUP BY distance_group
