SELECT client_id, count(*) AS loan_count, sum(amount - payments)::DECIMAL(29, 2) AS balance
FROM loan JOIN disp USING (account_id) JOIN bank_client USING (client_id)
WHERE year(birth_date) > 1990
GROUP BY client_id HAVING loan_count > 5 AND balance > 1000
