-- Activity per account over distinct transactions: count, amount sum, latest load time.
SELECT acct_nbr, count(*)::BIGINT AS transactions, sum(tran_amt) AS amount_sum,
       max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM bank_transactions)
GROUP BY acct_nbr
