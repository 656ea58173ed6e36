SELECT district_id, count(*) AS customer_amount, count(DISTINCT client_id) AS distinct_customers,
       sum(amount)::DECIMAL(28, 2) AS loans_given_amount, count(*) AS loans_given_count,
       100 * sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0) AS amount_share
FROM owner_loans
WHERE upper(status) IN ('A', 'C') AND district_id IS NOT NULL AND a2 IS NOT NULL
GROUP BY district_id
