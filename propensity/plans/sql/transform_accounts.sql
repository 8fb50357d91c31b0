-- Account type flags and median-filled balances per distinct account.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
m AS (SELECT median(starting_balance) AS sb, median(ending_balance) AS eb FROM a)
SELECT acct_nbr, cust_id,
       coalesce(acct_type = 'CK', false)::INT AS ck_acct_ind,
       coalesce(acct_type = 'SV', false)::INT AS sv_acct_ind,
       coalesce(acct_type = 'CC', false)::INT AS cc_acct_ind,
       coalesce(starting_balance, sb) AS starting_balance,
       coalesce(ending_balance, eb) AS ending_balance
FROM a, m
