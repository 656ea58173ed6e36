SELECT account_district_id AS district_id, count(*) AS repaid_loans,
       sum(amount)::DECIMAL(28, 2) AS repaid_amount,
       (row_number() OVER (ORDER BY repaid_loans DESC, district_id))::INT AS count_position,
       (row_number() OVER (ORDER BY repaid_amount DESC NULLS LAST, district_id))::INT
       AS amount_position
FROM loan JOIN disp USING (account_id)
WHERE upper(type) = 'OWNER' AND upper(status) IN ('A', 'C') AND account_district_id IS NOT NULL
GROUP BY 1
