SELECT year, day_of_week, count(*) AS flights_amount FROM flown GROUP BY year, day_of_week
