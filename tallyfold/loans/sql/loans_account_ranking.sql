SELECT *, row_number() OVER (ORDER BY account_loans DESC, amount DESC NULLS LAST,
                             account_avg_amount NULLS FIRST, loan_id) AS position
FROM (
    SELECT loan_id, account_id, amount, count(*) OVER account AS account_loans,
           avg(amount) OVER account AS account_avg_amount
    FROM loan WHERE upper(status) IN ('A', 'C')
    WINDOW account AS (PARTITION BY account_id)
)
