-- One row per loan and owner's right to its account, where the owner is a known client.
owner_loans AS (
    SELECT * FROM loan JOIN disp USING (account_id) JOIN bank_client USING (client_id)
    WHERE upper(type) = 'OWNER'
)
