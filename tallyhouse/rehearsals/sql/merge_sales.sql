WITH bronze AS (SELECT *, 'silver.crm_sales_details' AS table_name FROM crm_sales_details), delta AS ${merge_sides}
FROM ${upserted_sales}
