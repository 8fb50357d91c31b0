-- The 29-column feature table written as the direct customer -> account ->
-- transaction left join and a grouped roll-up (the form the Spark plan
-- reproduces from partial sums).  DuckDB dialect.
WITH c AS (SELECT DISTINCT * FROM bank_customer),
a AS (SELECT DISTINCT * FROM bank_accounts),
t AS (SELECT DISTINCT * FROM bank_transactions),
fit AS (
  SELECT median(income) AS income_med, median(age) AS age_med,
         median(years_with_bank) AS years_med, median(nbr_children) AS children_med,
         quantile_disc(gender, 0.5) AS gender_fill,
         quantile_disc(marital_status, 0.5) AS marital_fill,
         quantile_disc(state_code, 0.5) AS state_fill
  FROM c),
filled AS (
  SELECT c.cust_id,
         coalesce(c.income, fit.income_med) AS income_f,
         coalesce(c.age, fit.age_med) AS age_f,
         trunc(coalesce(c.years_with_bank, fit.years_med))::INT AS tot_cust_years,
         trunc(coalesce(c.nbr_children, fit.children_med))::INT AS tot_children,
         coalesce(c.gender, fit.gender_fill) AS gender_f,
         coalesce(c.marital_status, fit.marital_fill) AS marital_f,
         coalesce(c.state_code, fit.state_fill) AS state_f,
         CASE WHEN c.state_code IN ('CA', 'NY', 'TX', 'OH', 'AZ', 'IL') THEN c.state_code ELSE 'OTHER' END AS state_code
  FROM c, fit),
rng AS (SELECT min(income_f) AS ilo, max(income_f) AS ihi, min(age_f) AS alo, max(age_f) AS ahi FROM filled),
cust AS (
  SELECT f.cust_id,
         CASE WHEN ihi = ilo THEN 1 ELSE least(100, floor(100 * (income_f - ilo) / (ihi - ilo)) + 1) END::INT AS income_bins,
         CASE WHEN ahi = alo THEN 1 ELSE least(10, floor(10 * (age_f - alo) / (ahi - alo)) + 1) END::INT AS age_bins,
         tot_cust_years, tot_children,
         (gender_f = 'F')::INT AS female_ind,
         (marital_f = 1)::INT AS single_ind, (marital_f = 2)::INT AS married_ind,
         (marital_f = 3)::INT AS separated_ind,
         state_code,
         (state_f = 'CA')::INT AS ca_resident_ind, (state_f = 'NY')::INT AS ny_resident_ind,
         (state_f = 'TX')::INT AS tx_resident_ind, (state_f = 'IL')::INT AS il_resident_ind,
         (state_f = 'AZ')::INT AS az_resident_ind, (state_f = 'OH')::INT AS oh_resident_ind
  FROM filled f, rng),
afit AS (SELECT median(starting_balance) AS sb, median(ending_balance) AS eb FROM a),
acct AS (
  SELECT a.acct_nbr, a.cust_id,
         coalesce(a.acct_type = 'CK', false)::INT AS ck_acct_ind,
         coalesce(a.acct_type = 'SV', false)::INT AS sv_acct_ind,
         coalesce(a.acct_type = 'CC', false)::INT AS cc_acct_ind,
         coalesce(a.starting_balance, afit.sb) + coalesce(a.ending_balance, afit.eb) AS bal
  FROM a, afit),
acct2 AS (
  SELECT acct_nbr, cust_id, ck_acct_ind, sv_acct_ind, cc_acct_ind,
         CASE WHEN ck_acct_ind = 1 THEN bal ELSE 0 END AS ck_bal,
         CASE WHEN sv_acct_ind = 1 THEN bal ELSE 0 END AS sv_bal,
         CASE WHEN cc_acct_ind = 1 THEN bal ELSE 0 END AS cc_bal
  FROM acct),
tr AS (
  SELECT acct_nbr, principal_amt + interest_amt AS amt,
         CASE WHEN month(tran_date) BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS q1,
         CASE WHEN month(tran_date) BETWEEN 4 AND 6 THEN 1 ELSE 0 END AS q2,
         CASE WHEN month(tran_date) BETWEEN 7 AND 9 THEN 1 ELSE 0 END AS q3,
         CASE WHEN month(tran_date) BETWEEN 10 AND 12 THEN 1 ELSE 0 END AS q4
  FROM t),
j AS (
  SELECT cust.*, acct2.ck_acct_ind AS ck, acct2.sv_acct_ind AS sv, acct2.cc_acct_ind AS cc,
         acct2.ck_bal, acct2.sv_bal, acct2.cc_bal,
         CASE WHEN acct2.ck_acct_ind = 1 THEN tr.amt ELSE 0 END AS ck_amt,
         CASE WHEN acct2.sv_acct_ind = 1 THEN tr.amt ELSE 0 END AS sv_amt,
         CASE WHEN acct2.cc_acct_ind = 1 THEN tr.amt ELSE 0 END AS cc_amt,
         tr.q1, tr.q2, tr.q3, tr.q4
  FROM cust LEFT JOIN acct2 ON cust.cust_id = acct2.cust_id
            LEFT JOIN tr ON acct2.acct_nbr = tr.acct_nbr)
SELECT cust_id, max(income_bins) AS income_bins, max(age_bins) AS age_bins,
       max(tot_cust_years) AS tot_cust_years, max(tot_children) AS tot_children,
       max(female_ind) AS female_ind, max(single_ind) AS single_ind,
       max(married_ind) AS married_ind, max(separated_ind) AS separated_ind,
       max(state_code) AS state_code,
       max(ca_resident_ind) AS ca_resident_ind, max(ny_resident_ind) AS ny_resident_ind,
       max(tx_resident_ind) AS tx_resident_ind, max(il_resident_ind) AS il_resident_ind,
       max(az_resident_ind) AS az_resident_ind, max(oh_resident_ind) AS oh_resident_ind,
       max(ck) AS ck_acct_ind, max(sv) AS sv_acct_ind, max(cc) AS cc_acct_ind,
       avg(ck_bal) AS ck_avg_bal, avg(sv_bal) AS sv_avg_bal, avg(cc_bal) AS cc_avg_bal,
       avg(ck_amt) AS ck_avg_tran_amt, avg(sv_amt) AS sv_avg_tran_amt, avg(cc_amt) AS cc_avg_tran_amt,
       sum(q1)::BIGINT AS q1_trans_cnt, sum(q2)::BIGINT AS q2_trans_cnt,
       sum(q3)::BIGINT AS q3_trans_cnt, sum(q4)::BIGINT AS q4_trans_cnt
FROM j GROUP BY cust_id
