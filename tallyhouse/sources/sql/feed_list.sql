-- The feeds, with the name of each field and a letter for its type: Bigint, Int, Text, Date or timeStamp.
FROM (VALUES
    ('crm_cust_info', 'CRM', 'source_crm/cust_info', 'BTTTTTD',
     'cst_id cst_key cst_firstname cst_lastname cst_material_status cst_gndr cst_create_date'),
    ('crm_prd_info', 'CRM', 'source_crm/prd_info', 'BTTITSS',
     'prd_id prd_key prd_nm prd_cost prd_line prd_start_dt prd_end_dt'),
    ('crm_sales_details', 'CRM', 'source_crm/sales_details', 'TTBIIIIII',
     'sls_ord_num sls_prd_key sls_cust_id sls_order_dt sls_ship_dt sls_due_dt sls_sales sls_quantity sls_price'),
    ('erp_cust_az12', 'ERP', 'source_erp/CUST_AZ12', 'TDT', 'cid bdate gen'),
    ('erp_loc_a101', 'ERP', 'source_erp/LOC_A101', 'TT', 'cid cntry'),
    ('erp_px_cat_g1v2', 'ERP', 'source_erp/PX_CAT_G1V2', 'TTTT', 'id cat subcat maintainance')
) feeds (name, source_system, path_start, field_types, field_names)
