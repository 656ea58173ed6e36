SELECT dept_name, count(*) AS amount, avg(salary) AS avg_salary
FROM current_pay JOIN dept_emp USING (emp_no) WHERE dept_name IS NOT NULL GROUP BY dept_name
