SELECT sls_order_dt AS order_date, count(*) AS line_count,
       coalesce(sum(sls_sales), 0)::BIGINT AS total_sales, coalesce(sum(sls_quantity), 0)::BIGINT AS total_quantity
FROM ${stream_merge_sales}
GROUP BY ALL
