SELECT gender, count(*) FILTER (upper(status) IN ('A', 'C')) AS repaid, count(*) - repaid AS unpaid,
       round(100 * repaid / count(*))::INT AS repaid_pct
FROM owner_loans WHERE upper(status) IN ('A', 'B', 'C', 'D') GROUP BY gender
