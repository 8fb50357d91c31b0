-- Latest valid prediction per model version and customer; ties keep the larger class.
WITH s AS (SELECT DISTINCT * FROM scorer_output),
p AS (
  SELECT model_version, cust_id, scored_at,
         CASE WHEN json_valid(score_result) AND json_type(score_result) = 'OBJECT'
              THEN json_extract(score_result, '$."predicted_cc_acct_ind"') END AS v
  FROM s),
k AS (
  SELECT model_version, cust_id, scored_at,
         TRY_CAST(trim(CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' ELSE v::VARCHAR END) AS DOUBLE) AS d
  FROM p)
SELECT model_version, cust_id, max(scored_at) AS scored_at,
       arg_max(d::INT, (scored_at, d)) AS y_pred
FROM k WHERE d IN (0, 1)
GROUP BY model_version, cust_id
