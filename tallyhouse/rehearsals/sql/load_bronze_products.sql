SELECT fields[1]::BIGINT AS prd_id, fields[2] AS prd_key, fields[3] AS prd_nm, fields[4]::INT AS prd_cost,
       fields[5] AS prd_line, trim(fields[6])::TIMESTAMP AS prd_start_dt, trim(fields[7])::TIMESTAMP AS prd_end_dt,
       ingestion_timestamp, file_source
FROM ${loaded_records}
WHERE table_name = 'bronze.crm_prd_info'
