-- Lower medians of gender, marital status and state code over distinct customers.
WITH c AS (SELECT DISTINCT * FROM bank_customer)
SELECT quantile_disc(gender, 0.5) AS gender_fill,
       quantile_disc(marital_status, 0.5)::INT AS marital_status_fill,
       quantile_disc(state_code, 0.5) AS state_code_fill
FROM c
