-- Demographic transforms per distinct customer: median-filled bins and counts,
-- lower-median-filled one-hot flags, recoded state code.
WITH c AS (SELECT DISTINCT * FROM bank_customer),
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
rng AS (SELECT min(income_f) AS ilo, max(income_f) AS ihi, min(age_f) AS alo, max(age_f) AS ahi FROM filled)
SELECT f.cust_id,
       CASE WHEN ihi = ilo THEN 1 ELSE least(100, floor(100 * (income_f - ilo) / (ihi - ilo)) + 1) END::INT AS income_bins,
       CASE WHEN ahi = alo THEN 1 ELSE least(10, floor(10 * (age_f - alo) / (ahi - alo)) + 1) END::INT AS age_bins,
       tot_cust_years, tot_children, state_code,
       coalesce(gender_f = 'M', false)::INT AS male_ind, coalesce(gender_f = 'F', false)::INT AS female_ind,
       coalesce(marital_f = 1, false)::INT AS single_ind, coalesce(marital_f = 2, false)::INT AS married_ind,
       coalesce(marital_f = 3, false)::INT AS separated_ind, coalesce(marital_f = 4, false)::INT AS widower_ind,
       coalesce(state_f = 'CA', false)::INT AS ca_resident_ind, coalesce(state_f = 'NY', false)::INT AS ny_resident_ind,
       coalesce(state_f = 'TX', false)::INT AS tx_resident_ind, coalesce(state_f = 'IL', false)::INT AS il_resident_ind,
       coalesce(state_f = 'AZ', false)::INT AS az_resident_ind, coalesce(state_f = 'OH', false)::INT AS oh_resident_ind
FROM filled f, rng
