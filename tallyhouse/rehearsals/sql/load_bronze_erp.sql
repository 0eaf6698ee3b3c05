WITH records AS ${loaded_records}
SELECT table_name, cid, bdate, gen, cntry, id, cat, subcat, maintainance, ingestion_timestamp, file_source
FROM (
    SELECT *, fields[1] AS cid, fields[2]::DATE AS bdate, fields[3] AS gen
    FROM records WHERE table_name = 'bronze.erp_cust_az12'
    UNION ALL BY NAME
    SELECT *, fields[1] AS cid, fields[2] AS cntry
    FROM records WHERE table_name = 'bronze.erp_loc_a101'
    UNION ALL BY NAME
    SELECT *, fields[1] AS id, fields[2] AS cat, fields[3] AS subcat, fields[4] AS maintainance
    FROM records WHERE table_name = 'bronze.erp_px_cat_g1v2'
)
