SELECT (grouping(year) + grouping(quarter) + grouping(month))::INT AS level, year, quarter, month,
       count(*) AS loans, avg(amount) AS avg_amount, sum(amount)::DECIMAL(28, 2) AS sum_amount
FROM (
    SELECT year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month, amount
    FROM loan
)
GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0
