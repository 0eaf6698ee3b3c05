-- The dimension that `customers`, `demographics` and `locations` give.
WITH integrated (customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate,
                 create_date) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_material_status,
           coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a'), bdate, cst_create_date
    FROM customers
    LEFT JOIN demographics ON demographics.cid = cst_key
    LEFT JOIN locations ON locations.cid = cst_key
)
SELECT row_number() OVER (ORDER BY integrated) AS customer_key, * FROM integrated
