-- Every feature row scored by the smallest stored logistic version: the
-- version's intercept plus coefficient times feature, through the logistic link.
WITH v AS (SELECT min(model_version) AS version FROM logit_models),
b AS (
  SELECT max(CASE WHEN term = '(Intercept)' THEN coefficient END) AS b0,
         max(CASE WHEN term = 'income_bins' THEN coefficient END) AS income_bins,
         max(CASE WHEN term = 'age_bins' THEN coefficient END) AS age_bins,
         max(CASE WHEN term = 'tot_cust_years' THEN coefficient END) AS tot_cust_years,
         max(CASE WHEN term = 'tot_children' THEN coefficient END) AS tot_children,
         max(CASE WHEN term = 'female_ind' THEN coefficient END) AS female_ind,
         max(CASE WHEN term = 'single_ind' THEN coefficient END) AS single_ind,
         max(CASE WHEN term = 'married_ind' THEN coefficient END) AS married_ind,
         max(CASE WHEN term = 'separated_ind' THEN coefficient END) AS separated_ind,
         max(CASE WHEN term = 'ca_resident_ind' THEN coefficient END) AS ca_resident_ind,
         max(CASE WHEN term = 'ny_resident_ind' THEN coefficient END) AS ny_resident_ind,
         max(CASE WHEN term = 'tx_resident_ind' THEN coefficient END) AS tx_resident_ind,
         max(CASE WHEN term = 'il_resident_ind' THEN coefficient END) AS il_resident_ind,
         max(CASE WHEN term = 'az_resident_ind' THEN coefficient END) AS az_resident_ind,
         max(CASE WHEN term = 'oh_resident_ind' THEN coefficient END) AS oh_resident_ind,
         max(CASE WHEN term = 'sv_acct_ind' THEN coefficient END) AS sv_acct_ind,
         max(CASE WHEN term = 'ck_avg_bal' THEN coefficient END) AS ck_avg_bal,
         max(CASE WHEN term = 'sv_avg_bal' THEN coefficient END) AS sv_avg_bal,
         max(CASE WHEN term = 'ck_avg_tran_amt' THEN coefficient END) AS ck_avg_tran_amt,
         max(CASE WHEN term = 'cc_avg_tran_amt' THEN coefficient END) AS cc_avg_tran_amt,
         max(CASE WHEN term = 'q1_trans_cnt' THEN coefficient END) AS q1_trans_cnt,
         max(CASE WHEN term = 'q2_trans_cnt' THEN coefficient END) AS q2_trans_cnt,
         max(CASE WHEN term = 'q3_trans_cnt' THEN coefficient END) AS q3_trans_cnt,
         max(CASE WHEN term = 'q4_trans_cnt' THEN coefficient END) AS q4_trans_cnt
  FROM logit_models, v WHERE model_version = v.version),
z AS (
  SELECT f.cust_id, f.cc_acct_ind,
         b.b0 + b.income_bins * f.income_bins + b.age_bins * f.age_bins
         + b.tot_cust_years * f.tot_cust_years + b.tot_children * f.tot_children
         + b.female_ind * f.female_ind + b.single_ind * f.single_ind
         + b.married_ind * f.married_ind + b.separated_ind * f.separated_ind
         + b.ca_resident_ind * f.ca_resident_ind + b.ny_resident_ind * f.ny_resident_ind
         + b.tx_resident_ind * f.tx_resident_ind + b.il_resident_ind * f.il_resident_ind
         + b.az_resident_ind * f.az_resident_ind + b.oh_resident_ind * f.oh_resident_ind
         + b.sv_acct_ind * f.sv_acct_ind + b.ck_avg_bal * f.ck_avg_bal
         + b.sv_avg_bal * f.sv_avg_bal + b.ck_avg_tran_amt * f.ck_avg_tran_amt
         + b.cc_avg_tran_amt * f.cc_avg_tran_amt + b.q1_trans_cnt * f.q1_trans_cnt
         + b.q2_trans_cnt * f.q2_trans_cnt + b.q3_trans_cnt * f.q3_trans_cnt
         + b.q4_trans_cnt * f.q4_trans_cnt AS z
  FROM features f, b)
SELECT cust_id, 1.0 / (1.0 + exp(-z)) AS Probability,
       (1.0 / (1.0 + exp(-z)) > 0.5)::INT AS pred_cc_acct_ind, cc_acct_ind
FROM z WHERE z IS NOT NULL
