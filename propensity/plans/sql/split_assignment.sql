-- 80/20 split of labelled feature rows by the md5 of 'seed:cust_id'.
SELECT cust_id,
       CASE WHEN ('0x' || substr(md5(':seed:' || cust_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.8
            THEN 1 ELSE 2 END::INT AS split_id
FROM features WHERE cc_acct_ind IS NOT NULL
