SELECT check_name, table_name, violations, violations = 0 AS passed FROM (
SELECT 'cst_id_key' AS check_name, 'crm_cust_info' AS table_name, (SELECT count(*) FROM (SELECT cst_id FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL) x) AS violations
UNION ALL SELECT 'cst_key_spaces' AS check_name, 'crm_cust_info' AS table_name, (SELECT count(*) FROM (SELECT 1 FROM silver_customers WHERE rtrim(cst_key) <> trim(cst_key)) x) AS violations
UNION ALL SELECT 'prd_id_key' AS check_name, 'crm_prd_info' AS table_name, (SELECT count(*) FROM (SELECT prd_id FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL) x) AS violations
UNION ALL SELECT 'prd_nm_spaces' AS check_name, 'crm_prd_info' AS table_name, (SELECT count(*) FROM (SELECT 1 FROM silver_products WHERE rtrim(prd_nm) <> trim(prd_nm)) x) AS violations
UNION ALL SELECT 'prd_cost_negative' AS check_name, 'crm_prd_info' AS table_name, (SELECT count(*) FROM (SELECT 1 FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL) x) AS violations
UNION ALL SELECT 'product_dates' AS check_name, 'crm_prd_info' AS table_name, (SELECT count(*) FROM (SELECT 1 FROM silver_products WHERE prd_end_dt < prd_start_dt) x) AS violations
UNION ALL SELECT 'sales_dates' AS check_name, 'crm_sales_details' AS table_name, (SELECT count(*) FROM (SELECT 1 FROM silver_sales WHERE sls_order_dt > sls_ship_dt UNION ALL SELECT 1 FROM silver_sales WHERE sls_order_dt > sls_due_dt) x) AS violations
UNION ALL SELECT 'due_date_invalid' AS check_name, 'crm_sales_details' AS table_name, (SELECT count(*) FROM (SELECT 1 FROM crm_sales_details WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101) x) AS violations
UNION ALL SELECT 'sales_amounts' AS check_name, 'crm_sales_details' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales WHERE CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0) x) AS violations
UNION ALL SELECT 'birthdate_range' AS check_name, 'erp_cust_az12' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01') x) AS violations
UNION ALL SELECT 'category_spaces' AS check_name, 'erp_px_cat_g1v2' AS table_name, (SELECT count(*) FROM (SELECT 1 FROM silver_categories WHERE rtrim(cat) <> trim(cat) OR rtrim(subcat) <> trim(subcat) OR rtrim(maintenance) <> trim(maintenance)) x) AS violations
) r
