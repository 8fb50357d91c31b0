-- Every feature row scored by every stored logistic version (long form:
-- complete feature rows unpivoted to (term, value), joined to coefficients by term).
WITH casted AS (SELECT cust_id, income_bins::DOUBLE AS income_bins, age_bins::DOUBLE AS age_bins,
                  tot_cust_years::DOUBLE AS tot_cust_years, tot_children::DOUBLE AS tot_children,
                  female_ind::DOUBLE AS female_ind, single_ind::DOUBLE AS single_ind,
                  married_ind::DOUBLE AS married_ind, separated_ind::DOUBLE AS separated_ind,
                  ca_resident_ind::DOUBLE AS ca_resident_ind, ny_resident_ind::DOUBLE AS ny_resident_ind,
                  tx_resident_ind::DOUBLE AS tx_resident_ind, il_resident_ind::DOUBLE AS il_resident_ind,
                  az_resident_ind::DOUBLE AS az_resident_ind, oh_resident_ind::DOUBLE AS oh_resident_ind,
                  sv_acct_ind::DOUBLE AS sv_acct_ind, ck_avg_bal, sv_avg_bal, ck_avg_tran_amt,
                  cc_avg_tran_amt, q1_trans_cnt::DOUBLE AS q1_trans_cnt, q2_trans_cnt::DOUBLE AS q2_trans_cnt,
                  q3_trans_cnt::DOUBLE AS q3_trans_cnt, q4_trans_cnt::DOUBLE AS q4_trans_cnt FROM features
  WHERE COLUMNS(* EXCLUDE (cust_id, state_code, ck_acct_ind, cc_acct_ind, cc_avg_bal, sv_avg_tran_amt)) IS NOT NULL),
long AS (UNPIVOT casted ON COLUMNS(* EXCLUDE (cust_id)) INTO NAME term VALUE x),
z AS (
  SELECT m.model_version, l.cust_id,
         sum(m.coefficient * l.x) AS s
  FROM long l JOIN logit_models m ON m.term = l.term
  GROUP BY m.model_version, l.cust_id),
b0 AS (SELECT model_version, coefficient AS b0 FROM logit_models WHERE term = '(Intercept)')
SELECT z.model_version, z.cust_id, 1.0 / (1.0 + exp(-(b0.b0 + z.s))) AS Probability,
       (1.0 / (1.0 + exp(-(b0.b0 + z.s))) > 0.5)::INT AS pred
FROM z JOIN b0 ON b0.model_version = z.model_version
