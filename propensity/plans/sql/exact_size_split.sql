-- Labelled rows ordered by the split hash then cust_id; the first round(0.8 n) go to split 1.
WITH l AS (SELECT cust_id, ('0x' || substr(md5('42:' || cust_id::VARCHAR), 1, 8))::BIGINT AS h
           FROM features WHERE cc_acct_ind IS NOT NULL),
r AS (SELECT cust_id, row_number() OVER (ORDER BY h, cust_id) AS rk, count(*) OVER () AS n FROM l)
SELECT cust_id, CASE WHEN rk <= floor(0.8 * n + 0.5) THEN 1 ELSE 2 END::INT AS split_id FROM r
