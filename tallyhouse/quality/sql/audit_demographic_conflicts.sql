WITH delta AS (FROM erp_cust_az12)
SELECT clean_cid AS cid, clean_bdate AS bdate, clean_gen AS gen, count(*) AS raw_rows,
       if(clean_cid IS NULL, NULL, count(*) OVER (PARTITION BY clean_cid)) AS variants
FROM ${standardized_demographics}
GROUP BY clean_cid, clean_bdate, clean_gen
