-- The fact of the merged silver tables, with the columns of both dimensions.
WITH customers AS ${merge_customers},
     demographics AS ${merge_demographics},
     locations AS ${merge_locations},
     products AS ${merge_products},
     categories AS ${merge_categories},
     sales AS ${merge_sales},
     dim_customers AS ${customer_dimension},
     dim_products AS ${product_dimension}
FROM ${keyed_sales}
