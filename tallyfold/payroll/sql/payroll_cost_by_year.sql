WITH paid_days AS (
    SELECT emp_no, day, arg_max(coalesce(salary, 0), from_date) AS salary
    FROM (
        SELECT *, unnest(range(greatest(from_date, DATE '1985-01-01'),
                               least(to_date, DATE '2003-01-01'), INTERVAL 1 DAY))::DATE AS day
        FROM salaries WHERE from_date < to_date
    )
    GROUP BY 1, 2
),
shares AS (
    SELECT p.*, dept_name,
           1 / count(*) OVER (PARTITION BY p.emp_no, day)
             / dayofyear(make_date(year(day), 12, 31)) AS years
    FROM paid_days p
    LEFT JOIN dept_emp d ON d.emp_no = p.emp_no AND d.from_date <= day AND day < d.to_date
)
SELECT year(day)::INT AS year, dept_name, count(DISTINCT emp_no) AS employees,
       sum(years) AS person_years, sum(years * salary) AS cost
FROM shares GROUP BY 1, 2
