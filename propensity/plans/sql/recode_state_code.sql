-- State codes kept when exactly one of six values, else OTHER.
SELECT DISTINCT cust_id,
       CASE WHEN state_code IN ('CA', 'NY', 'TX', 'OH', 'AZ', 'IL') THEN state_code ELSE 'OTHER' END AS state_code
FROM bank_customer
