SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM silver_customers WHERE rtrim(cst_key) <> trim(cst_key)
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, prd_nm AS value FROM silver_products WHERE rtrim(prd_nm) <> trim(prd_nm)
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, cat AS value FROM silver_categories WHERE rtrim(cat) <> trim(cat)
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, subcat AS value FROM silver_categories WHERE rtrim(subcat) <> trim(subcat)
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, maintenance AS value FROM silver_categories WHERE rtrim(maintenance) <> trim(maintenance)
