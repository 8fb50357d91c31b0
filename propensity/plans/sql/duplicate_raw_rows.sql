-- Rows, distinct rows and repeats per raw table.
WITH n AS (
  SELECT 'bank_customer' AS table_name, (SELECT count(*) FROM bank_customer) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_customer)) AS distinct_rows
  UNION ALL
  SELECT 'bank_accounts', (SELECT count(*) FROM bank_accounts),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_accounts))
  UNION ALL
  SELECT 'bank_transactions', (SELECT count(*) FROM bank_transactions),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions))
  UNION ALL
  SELECT 'scorer_output', (SELECT count(*) FROM scorer_output),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM scorer_output)))
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated FROM n
