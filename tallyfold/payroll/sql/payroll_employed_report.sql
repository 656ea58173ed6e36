WITH paid AS (
    SELECT emp_no, salary FROM salaries WHERE from_date <= '2000-10-11' AND to_date > '2000-10-11'
    QUALIFY from_date = max(from_date) OVER (PARTITION BY emp_no)
),
employed AS (
    SELECT *, avg(salary) OVER (PARTITION BY dept_name) AS department_mean
    FROM paid JOIN dept_emp USING (emp_no)
    WHERE from_date <= '2000-10-11' AND to_date > '2000-10-11' AND dept_name IS NOT NULL
)
SELECT gender, dept_name, avg(salary) AS avg_salary, count(*) AS amount,
       100 * avg_salary / nullif(any_value(department_mean), 0) AS diff
FROM employed GROUP BY gender, dept_name
