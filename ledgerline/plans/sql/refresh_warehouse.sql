SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, count(*) AS row_count FROM crm_cust_info
UNION ALL SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, count(*) AS row_count FROM crm_prd_info
UNION ALL SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, count(*) AS row_count FROM crm_sales_details
UNION ALL SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, count(*) AS row_count FROM erp_cust_az12
UNION ALL SELECT 'bronze' AS layer, 'erp_loc_a101' AS table_name, count(*) AS row_count FROM erp_loc_a101
UNION ALL SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, count(*) AS row_count FROM erp_px_cat_g1v2
UNION ALL SELECT 'silver', 'crm_cust_info', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM silver_demographics
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM silver_locations
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM silver_categories
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'gold', 'report_customers', count(DISTINCT coalesce(customer_key, -1)) FROM fact_sales WHERE order_date IS NOT NULL
UNION ALL SELECT 'gold', 'report_products', count(*) FROM (SELECT DISTINCT p.product_id, p.product_name, p.cost, f.price, p.product_line, p.subcategory, p.start_date, p.maintenance FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key) x
