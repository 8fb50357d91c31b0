-- Scorer rows per model version and reason, zero-filled.
WITH s AS (SELECT DISTINCT * FROM scorer_output),
r AS (
  SELECT model_version,
         CASE WHEN score_result IS NULL THEN 'null'
              WHEN NOT json_valid(score_result) OR json_type(score_result) <> 'OBJECT' THEN 'malformed'
              WHEN json_extract(score_result, '$."predicted_cc_acct_ind"') IS NULL
                   AND NOT list_contains(json_keys(score_result), 'predicted_cc_acct_ind') THEN 'missing_key'
              WHEN coalesce(TRY_CAST(trim(CASE WHEN json_type(json_extract(score_result, '$."predicted_cc_acct_ind"')) = 'VARCHAR'
                        THEN json_extract_string(score_result, '$."predicted_cc_acct_ind"')
                        ELSE json_extract(score_result, '$."predicted_cc_acct_ind"')::VARCHAR END) AS DOUBLE) IN (0, 1), false)
                   THEN 'kept'
              ELSE 'not_0_or_1' END AS reason
  FROM s),
g AS (SELECT DISTINCT model_version, unnest(['null', 'malformed', 'missing_key', 'not_0_or_1', 'kept']) AS reason FROM s)
SELECT g.model_version, g.reason, count(r.reason)::BIGINT AS row_count
FROM g LEFT JOIN r ON r.model_version = g.model_version AND r.reason = g.reason
GROUP BY g.model_version, g.reason
