-- Quarter flags and total amount per distinct transaction.
SELECT tran_id, acct_nbr,
       coalesce(quarter(tran_date) = 1, false)::INT AS q1_trans,
       coalesce(quarter(tran_date) = 2, false)::INT AS q2_trans,
       coalesce(quarter(tran_date) = 3, false)::INT AS q3_trans,
       coalesce(quarter(tran_date) = 4, false)::INT AS q4_trans,
       principal_amt + interest_amt AS amount
FROM (SELECT DISTINCT * FROM bank_transactions)
