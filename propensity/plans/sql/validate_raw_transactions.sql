-- Transactions with unknown accounts, no date or no amount.
WITH t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT tran_id, 'unknown_account' AS issue FROM t
 WHERE acct_nbr NOT IN (SELECT acct_nbr FROM bank_accounts)
UNION ALL
SELECT tran_id, 'null_date' FROM t WHERE tran_date IS NULL
UNION ALL
SELECT tran_id, 'null_amount' FROM t WHERE principal_amt IS NULL OR interest_amt IS NULL
