SELECT emp_no, from_date, to_date, salary, from_date <= DATE '2000-10-11' AS started
FROM current_pay
