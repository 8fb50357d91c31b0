-- Valid 0/1 class predictions from the scorer's JSON (exact key, numbers or numeric strings).
WITH s AS (SELECT DISTINCT * FROM scorer_output),
p AS (
  SELECT model_version, cust_id, scored_at,
         CASE WHEN json_valid(score_result) AND json_type(score_result) = 'OBJECT'
              THEN json_extract(score_result, '$."predicted_cc_acct_ind"') END AS v
  FROM s)
SELECT model_version, cust_id, scored_at,
       TRY_CAST(trim(CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' ELSE v::VARCHAR END) AS DOUBLE)::INT AS y_pred
FROM p
WHERE TRY_CAST(trim(CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' ELSE v::VARCHAR END) AS DOUBLE) IN (0, 1)
