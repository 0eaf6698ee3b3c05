-- One raw row per order, product and `batch` of `delta`, and every row that lacks either key.
FROM delta
QUALIFY sls_ord_num IS NULL OR sls_prd_key IS NULL OR 1 = row_number() OVER (
    PARTITION BY batch, sls_ord_num, sls_prd_key
    ORDER BY ingestion_timestamp DESC, file_source DESC, sls_cust_id DESC NULLS LAST, sls_order_dt DESC NULLS LAST,
             sls_ship_dt DESC NULLS LAST, sls_due_dt DESC NULLS LAST, sls_sales DESC NULLS LAST,
             sls_quantity DESC NULLS LAST, sls_price DESC NULLS LAST)
