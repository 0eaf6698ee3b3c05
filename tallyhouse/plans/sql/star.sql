-- The fact of a first load, with the columns of both dimensions.
WITH sales AS ${load_silver_sales}, dim_products AS ${gold_dim_products}, dim_customers AS ${gold_dim_customers}
FROM ${keyed_sales}
