WITH customers AS ${load_silver_customers},
     demographics AS ${load_silver_demographics},
     locations AS ${load_silver_locations}
FROM ${customer_dimension}
