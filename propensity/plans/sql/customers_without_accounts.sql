-- Distinct customers that own no account.
SELECT DISTINCT c.cust_id FROM bank_customer c
WHERE NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.cust_id = c.cust_id)
