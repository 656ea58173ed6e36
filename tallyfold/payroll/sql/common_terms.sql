-- Each employee's salary records that end first after the report's date.
current_pay AS (
    SELECT * FROM salaries WHERE to_date > DATE '2000-10-11'
    QUALIFY to_date = min(to_date) OVER (PARTITION BY emp_no)
)
