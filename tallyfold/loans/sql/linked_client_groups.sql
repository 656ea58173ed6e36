WITH RECURSIVE rights AS (
    SELECT DISTINCT client_id, account_id FROM disp
    WHERE client_id IS NOT NULL AND account_id IS NOT NULL
),
reachable AS (
    SELECT client_id, client_id AS other FROM rights
    UNION
    SELECT r.client_id, b.client_id
    FROM reachable r
    JOIN rights a ON a.client_id = r.other
    JOIN rights b ON b.account_id = a.account_id
),
members AS (SELECT client_id, min(other) AS group_id FROM reachable GROUP BY client_id),
totals AS (
    SELECT group_id, count(DISTINCT account_id) AS group_accounts, count(loan_id) AS group_loans,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS group_amount
    FROM (SELECT DISTINCT group_id, account_id FROM members JOIN rights USING (client_id))
    LEFT JOIN loan USING (account_id)
    GROUP BY group_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_clients
FROM members JOIN totals USING (group_id)
