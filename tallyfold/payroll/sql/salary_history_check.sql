WITH covered AS (
    SELECT emp_no, from_date, to_date,
           (SELECT max(e.to_date) FROM salaries e
            WHERE e.emp_no = s.emp_no AND e.from_date < s.from_date AND e.to_date > e.from_date)
           AS covered_until
    FROM salaries s WHERE to_date > from_date
)
SELECT *, if(covered_until < from_date, 'gap', 'overlap') AS problem
FROM covered WHERE covered_until <> from_date
UNION ALL
SELECT emp_no, from_date, to_date, NULL, 'invalid'
FROM salaries WHERE (to_date > from_date) IS NOT TRUE
