WITH counted AS (
    SELECT gender, dept_name, salary, avg(salary) OVER (PARTITION BY dept_name) AS department_mean
    FROM current_pay JOIN dept_emp USING (emp_no) WHERE dept_name IS NOT NULL
)
SELECT gender, dept_name, avg(salary) AS avg_salary, count(*) AS amount,
       100 * avg_salary / nullif(any_value(department_mean), 0) AS diff,
       DATE '2000-10-31' AS report_date
FROM counted GROUP BY gender, dept_name
