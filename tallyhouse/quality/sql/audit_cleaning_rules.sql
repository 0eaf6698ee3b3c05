-- Every raw row is a batch of its own, so that it is cleaned without any other being dropped for it.
WITH customers AS MATERIALIZED (SELECT *, row_number() OVER () AS batch FROM crm_cust_info),
     products AS MATERIALIZED (SELECT *, row_number() OVER () AS batch FROM crm_prd_info),
     sales AS MATERIALIZED (SELECT *, row_number() OVER () AS batch FROM crm_sales_details),
     demographics AS MATERIALIZED (SELECT *, row_number() OVER () AS batch FROM erp_cust_az12),
     locations AS MATERIALIZED (SELECT *, row_number() OVER () AS batch FROM erp_loc_a101),
     pairs (name, raw_row, cleaned_row) AS (
         SELECT 'crm_cust_info', to_json(r), to_json(c)
         FROM customers r JOIN (WITH delta AS (FROM customers) FROM ${cleaned_customers}) c USING (batch)
         UNION ALL SELECT 'crm_prd_info', to_json(r), to_json(c)
         FROM products r JOIN (WITH delta AS (FROM products) FROM ${cleaned_products}) c USING (batch)
         UNION ALL SELECT 'crm_sales_details', to_json(r), to_json(c)
         FROM sales r JOIN (WITH delta AS (FROM sales) FROM ${cleaned_sales}) c USING (batch)
         UNION ALL SELECT 'erp_cust_az12', to_json(r), to_json(c)
         FROM demographics r JOIN (WITH delta AS (FROM demographics) FROM ${cleaned_demographics}) c USING (batch)
         UNION ALL SELECT 'erp_loc_a101', to_json(r), to_json(c)
         FROM locations r JOIN (WITH delta AS (FROM locations) FROM ${cleaned_locations}) c USING (batch)),
     ruled AS (
         SELECT name, unnest(names) AS column_name
         FROM (VALUES
             ('crm_cust_info', ['cst_firstname', 'cst_lastname', 'cst_material_status', 'cst_gndr']),
             ('crm_prd_info', ['prd_key', 'prd_cost', 'prd_line', 'prd_start_dt']),
             ('crm_sales_details', ['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales']),
             ('erp_cust_az12', ['cid', 'bdate', 'gen']),
             ('erp_loc_a101', ['cid', 'cntry'])) rules (name, names)),
     compared AS (
         SELECT name, column_name, raw_row IS NOT NULL AS is_row,
                nullif(raw_row ->> column_name, 'n/a') AS raw, nullif(cleaned_row ->> column_name, 'n/a') AS cleaned
         FROM ruled LEFT JOIN pairs USING (name))
SELECT 'bronze.' || name AS table_name, column_name,
       count(*) FILTER (is_row) AS checked_rows,
       count(*) FILTER (raw IS NOT NULL AND cleaned IS NULL) AS emptied_rows,
       count(*) FILTER (raw IS NULL AND cleaned IS NOT NULL) AS filled_rows,
       count(*) FILTER (raw != cleaned AND NOT ends_with(column_name, '_dt')) AS altered_rows
FROM compared
GROUP BY ALL
