SELECT gender, count(*) AS loans, (2023 - round(avg(year(birth_date))))::INT AS avg_age
FROM owner_loans GROUP BY gender
