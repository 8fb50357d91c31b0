-- Key rows of customers left-joined to accounts and transactions.
WITH c AS (SELECT DISTINCT cust_id FROM bank_customer),
a AS (SELECT DISTINCT acct_nbr, cust_id FROM bank_accounts),
t AS (SELECT DISTINCT tran_id, acct_nbr FROM bank_transactions)
SELECT c.cust_id, a.acct_nbr, t.tran_id
FROM c LEFT JOIN a ON a.cust_id = c.cust_id LEFT JOIN t ON t.acct_nbr = a.acct_nbr
