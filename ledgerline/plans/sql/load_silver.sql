SELECT 'crm_cust_info' AS table_name, count(*) AS row_count FROM silver_customers
UNION ALL SELECT 'crm_prd_info' AS table_name, count(*) AS row_count FROM silver_products
UNION ALL SELECT 'crm_sales_details' AS table_name, count(*) AS row_count FROM silver_sales
UNION ALL SELECT 'erp_cust_az12' AS table_name, count(*) AS row_count FROM silver_demographics
UNION ALL SELECT 'erp_loc_a101' AS table_name, count(*) AS row_count FROM silver_locations
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, count(*) AS row_count FROM silver_categories
