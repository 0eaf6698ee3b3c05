WITH marks AS (SELECT map(list(table_name), list(watermark)) AS of_table FROM ${silver_watermarks}),
     old_sales AS (
         FROM crm_sales_details WHERE ingestion_timestamp <= (SELECT of_table['silver.crm_sales_details'] FROM marks)),
     a AS (
         WITH crm_sales_details AS (FROM old_sales),
              crm_cust_info AS (
                  FROM crm_cust_info WHERE ingestion_timestamp <= (SELECT of_table['silver.crm_cust_info'] FROM marks)),
              crm_prd_info AS ${stored_bronze_products},
              erp_loc_a101 AS (
                  FROM erp_loc_a101 WHERE ingestion_timestamp <= (SELECT of_table['silver.erp_loc_a101'] FROM marks)),
              erp_px_cat_g1v2 AS (
                  FROM erp_px_cat_g1v2
                  WHERE ingestion_timestamp <= (SELECT of_table['silver.erp_px_cat_g1v2'] FROM marks))
         FROM ${merged_star}),
     b AS (WITH crm_sales_details AS (FROM old_sales) FROM ${merged_star}),
     c AS (
         WITH crm_sales_details AS (
                  FROM crm_sales_details SEMI JOIN old_sales USING (sls_ord_num, sls_prd_key)
                  UNION ALL FROM old_sales WHERE sls_ord_num IS NULL OR sls_prd_key IS NULL)
         FROM ${merged_star}),
     cells AS (
         SELECT date_trunc('month', order_date)::DATE AS order_month, country, category,
                coalesce(sum(sales_amount) FILTER (fact = 'a'), 0)::BIGINT AS a,
                coalesce(sum(sales_amount) FILTER (fact = 'b'), 0)::BIGINT AS b,
                coalesce(sum(sales_amount) FILTER (fact = 'c'), 0)::BIGINT AS c,
                coalesce(sum(sales_amount) FILTER (fact = 'd'), 0)::BIGINT AS d
         FROM (SELECT 'a' AS fact, * FROM a UNION ALL SELECT 'b', * FROM b UNION ALL SELECT 'c', * FROM c
               UNION ALL SELECT 'd', * FROM ${merged_star})
         GROUP BY ALL)
SELECT order_month, country, category, a AS sales_before, b - a AS master_data_change, c - b AS correction_change,
       d - c AS new_lines_change, d AS sales_after
FROM cells
