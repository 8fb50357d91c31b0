-- Customer values the encoders cannot match.
WITH c AS (SELECT DISTINCT * FROM bank_customer)
SELECT cust_id, 'gender' AS column_name, gender AS value FROM c
 WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')
UNION ALL
SELECT cust_id, 'marital_status', marital_status::VARCHAR FROM c
 WHERE marital_status IS NOT NULL AND marital_status NOT IN (1, 2, 3, 4)
UNION ALL
SELECT cust_id, 'state_code', state_code FROM c
 WHERE state_code IS NOT NULL AND NOT regexp_full_match(state_code, '[A-Z]{2}')
