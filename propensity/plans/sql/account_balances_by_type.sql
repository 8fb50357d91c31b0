-- Median-filled starting plus ending balance in the column of the account type.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
m AS (SELECT median(starting_balance) AS sb, median(ending_balance) AS eb FROM a)
SELECT acct_nbr,
       CASE WHEN acct_type = 'CK' THEN coalesce(starting_balance, sb) + coalesce(ending_balance, eb) ELSE 0 END AS ck_bal,
       CASE WHEN acct_type = 'SV' THEN coalesce(starting_balance, sb) + coalesce(ending_balance, eb) ELSE 0 END AS sv_bal,
       CASE WHEN acct_type = 'CC' THEN coalesce(starting_balance, sb) + coalesce(ending_balance, eb) ELSE 0 END AS cc_bal
FROM a, m
