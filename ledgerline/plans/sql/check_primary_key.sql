SELECT 'crm_cust_info' AS table_name, cst_id AS key_value, count(*) AS row_count FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL SELECT 'crm_prd_info', prd_id, count(*) FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
