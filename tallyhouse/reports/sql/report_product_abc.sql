WITH sold AS (
    SELECT sls_prd_key AS product_number, sum(sls_sales)::BIGINT AS total_sales
    FROM ${load_silver_sales}
    WHERE sls_prd_key IS NOT NULL
    GROUP BY ALL
    HAVING total_sales > 0
)
SELECT *,
       row_number() OVER best_first AS position,
       sum(total_sales) OVER best_first / sum(total_sales) OVER () AS cumulative_share,
       CASE WHEN 100 * (sum(total_sales) OVER best_first - total_sales) < 80 * sum(total_sales) OVER () THEN 'A'
            WHEN 100 * (sum(total_sales) OVER best_first - total_sales) < 95 * sum(total_sales) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM sold
WINDOW best_first AS (ORDER BY total_sales DESC, product_number)
