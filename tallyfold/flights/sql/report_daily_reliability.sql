SELECT date, round(100 * count(*) FILTER (dep_delay_new > 0) / count(*))::INT AS reliability
FROM flown GROUP BY date
