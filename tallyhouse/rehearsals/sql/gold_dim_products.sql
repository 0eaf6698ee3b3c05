WITH products AS ${load_silver_products}, categories AS ${load_silver_categories}
FROM ${product_dimension}
