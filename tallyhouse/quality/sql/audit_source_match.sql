SELECT customer_number,
       count(cst_gndr) AS crm_customers,
       count(gen) > 0 AS in_demographics,
       count(cntry) > 0 AS in_locations,
       count(*) FILTER (cst_gndr != gen AND 'n/a' NOT IN (cst_gndr, gen)) AS gender_conflicts
FROM (SELECT cst_key AS customer_number, cst_gndr FROM ${load_silver_customers})
FULL JOIN (SELECT cid AS customer_number, gen FROM ${load_silver_demographics}) USING (customer_number)
FULL JOIN (SELECT cid AS customer_number, cntry FROM ${load_silver_locations}) USING (customer_number)
WHERE customer_number IS NOT NULL
GROUP BY customer_number
HAVING NOT (crm_customers = 1 AND in_demographics AND in_locations AND gender_conflicts = 0)
