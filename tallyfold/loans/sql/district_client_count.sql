SELECT a2, count(DISTINCT client_id) AS owners,
       (row_number() OVER (ORDER BY owners DESC, a2))::INT AS position
FROM bank_client JOIN disp USING (client_id)
WHERE upper(type) = 'OWNER' AND account_id IS NOT NULL AND a2 IS NOT NULL GROUP BY a2
