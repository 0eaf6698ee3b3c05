-- The sales table after merging each `batch` of `delta` in turn.
SELECT * EXCLUDE (batch, keyless) REPLACE (
           if(keyless, sls_order_dt, first_value(sls_order_dt) OVER batches) AS sls_order_dt,
           if(keyless, sls_ship_dt, first_value(sls_ship_dt) OVER batches) AS sls_ship_dt,
           if(keyless, sls_due_dt, first_value(sls_due_dt) OVER batches) AS sls_due_dt),
       batch AS dwh_create_date
FROM (SELECT *, sls_ord_num IS NULL OR sls_prd_key IS NULL AS keyless FROM ${cleaned_sales})
WINDOW batches AS (PARTITION BY sls_ord_num, sls_prd_key ORDER BY batch)
QUALIFY keyless OR lead(batch) OVER batches IS NULL
