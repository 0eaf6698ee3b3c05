-- One cleaned row per id and `batch` of the raw rows in `delta`.
SELECT batch, cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       coalesce(MAP {'s': 'Single', 'm': 'Married'}[lower(trim(cst_material_status, ' '))], 'n/a')
           AS cst_material_status,
       coalesce(MAP {'f': 'Female', 'm': 'Male'}[lower(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr,
       cst_create_date
FROM (
    FROM delta
    QUALIFY 1 = row_number() OVER (
        PARTITION BY batch, cst_id
        ORDER BY cst_create_date DESC NULLS FIRST, ingestion_timestamp DESC, file_source DESC, cst_key DESC NULLS LAST,
                 cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, cst_material_status DESC NULLS LAST,
                 cst_gndr DESC NULLS LAST)
)
