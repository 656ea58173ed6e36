SELECT date, count(*) AS flights, count(*) FILTER (dep_delay_new > 0) AS delayed,
       round(100 * delayed / flights)::INT AS reliability
FROM flown GROUP BY date
