-- Distinct transactions whose account does not exist.
SELECT DISTINCT t.tran_id, t.acct_nbr, t.tran_date FROM bank_transactions t
WHERE NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.acct_nbr = t.acct_nbr)
