WITH delta AS (SELECT *, ingestion_timestamp AS batch FROM crm_cust_info WHERE cst_id IS NOT NULL), changes AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr] AS tracked
    FROM ${cleaned_customers}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cst_id ORDER BY batch)
)
SELECT cst_id, row_number() OVER loads AS version, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr,
       batch AS valid_from, lead(batch) OVER loads AS valid_to
FROM changes
WINDOW loads AS (PARTITION BY cst_id ORDER BY batch)
