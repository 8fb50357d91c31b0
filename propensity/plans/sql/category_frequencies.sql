-- Value counts of the categorical model columns and the target on training rows
-- (nulls not counted); the target's values carry display labels.
SELECT column_name, value, count(*)::BIGINT AS row_count,
       CASE WHEN column_name = 'cc_acct_ind' THEN CASE value WHEN '0' THEN 'false' WHEN '1' THEN 'true' END END AS label
FROM (UNPIVOT (SELECT cc_acct_ind::VARCHAR AS cc_acct_ind, female_ind::VARCHAR AS female_ind,
                      single_ind::VARCHAR AS single_ind, married_ind::VARCHAR AS married_ind,
                      separated_ind::VARCHAR AS separated_ind, ca_resident_ind::VARCHAR AS ca_resident_ind,
                      ny_resident_ind::VARCHAR AS ny_resident_ind, tx_resident_ind::VARCHAR AS tx_resident_ind
               FROM train)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
