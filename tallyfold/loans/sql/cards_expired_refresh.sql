SELECT client_id, card_id, (card_issued + INTERVAL 3 YEAR)::DATE AS date_of_expiry, a3 AS address
FROM disp JOIN bank_client USING (client_id)
WHERE card_id IS NOT NULL AND a2 IS NOT NULL AND date_of_expiry < DATE '1998-04-19'
