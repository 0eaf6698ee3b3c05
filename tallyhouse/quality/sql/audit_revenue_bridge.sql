WITH delta AS (SELECT *, 0 AS batch FROM crm_sales_details), fact AS ${star},
    stages (step, stage, row_count, amount) AS (
    SELECT 1, 'bronze', count(*), sum(sls_sales) FROM crm_sales_details
    UNION ALL SELECT 2, 'deduplicated', count(*), sum(sls_sales) FROM ${deduplicated_sales}
    UNION ALL SELECT 3, 'silver', count(*), sum(sls_sales) FROM ${load_silver_sales}
    UNION ALL SELECT 4, 'fact', count(*), sum(sales_amount) FROM fact
    UNION ALL SELECT 5, 'star', count(*), sum(sales_amount) FROM fact WHERE customer_key + product_key IS NOT NULL
)
SELECT stage, row_count, coalesce(amount, 0)::BIGINT AS total_sales,
       total_sales - lag(total_sales) OVER (ORDER BY step) AS sales_change
FROM stages
