WITH old_products AS (WITH crm_prd_info AS ${stored_bronze_products} FROM ${merge_products}),
     starts AS (
         SELECT prd_key, cat_id, false AS is_added, max(prd_start_dt) AS start FROM old_products GROUP BY ALL
         UNION ALL
         SELECT prd_key, cat_id, true, max(prd_start_dt)
         FROM ${merge_products} ANTI JOIN old_products USING (prd_key, cat_id) GROUP BY ALL),
     product_keys AS (
         SELECT prd_key, is_added,
                row_number() OVER (ORDER BY is_added, start NULLS LAST, prd_key, cat_id) AS product_key
         FROM starts WHERE prd_key IS NOT NULL AND cat_id IS NOT NULL)
SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
       sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount, sls_quantity AS quantity,
       sls_price AS price, if(fate = 'kept' AND (is_added OR is_new), 'rekeyed', fate) AS change
FROM ${merged_sales_fates}
LEFT JOIN product_keys ON prd_key = sls_prd_key
LEFT JOIN ${gold_stable_customer_keys} ON customer_id = sls_cust_id
