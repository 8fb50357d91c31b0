-- Accounts with unknown owners, unencoded types or null balances.
WITH a AS (SELECT DISTINCT * FROM bank_accounts)
SELECT acct_nbr, 'null_owner' AS issue FROM a WHERE cust_id IS NULL
UNION ALL
SELECT acct_nbr, 'unknown_owner' FROM a
 WHERE cust_id IS NOT NULL AND cust_id NOT IN (SELECT cust_id FROM bank_customer)
UNION ALL
SELECT acct_nbr, 'unencoded_type' FROM a
 WHERE acct_type IS NOT NULL AND acct_type NOT IN ('CK', 'SV', 'CC')
UNION ALL
SELECT acct_nbr, 'null_balance' FROM a WHERE starting_balance IS NULL OR ending_balance IS NULL
