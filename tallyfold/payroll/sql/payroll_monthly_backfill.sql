WITH month_ends AS (
    SELECT last_day(month_start) AS report_date
    FROM range(DATE '1985-01-01', DATE '2003-01-01', INTERVAL 1 MONTH) months(month_start)
),
paid AS (
    SELECT report_date, emp_no, salary
    FROM month_ends JOIN salaries ON from_date <= report_date AND report_date < to_date
    QUALIFY from_date = max(from_date) OVER (PARTITION BY report_date, emp_no)
),
employed AS (
    SELECT *, avg(salary) OVER (PARTITION BY report_date, dept_name) AS department_mean
    FROM paid JOIN dept_emp USING (emp_no)
    WHERE from_date <= report_date AND report_date < to_date AND dept_name IS NOT NULL
)
SELECT report_date, gender, dept_name, avg(salary) AS avg_salary, count(*) AS amount,
       100 * avg_salary / nullif(any_value(department_mean), 0) AS diff
FROM employed GROUP BY report_date, gender, dept_name
