SELECT count(*) AS bronze_count,
       count(DISTINCT (sls_ord_num, sls_prd_key)) FILTER (keyed) + count(*) FILTER (NOT keyed) AS silver_count
FROM (SELECT *, sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL AS keyed FROM crm_sales_details)
