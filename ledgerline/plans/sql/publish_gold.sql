SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products' AS table_name, count(*) AS row_count FROM dim_products
UNION ALL SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM fact_sales
UNION ALL SELECT 'report_customers', count(DISTINCT coalesce(customer_key, -1)) FROM fact_sales WHERE order_date IS NOT NULL
UNION ALL SELECT 'report_products', count(*) FROM (SELECT DISTINCT p.product_id, p.product_name, p.cost, f.price, p.product_line, p.subcategory, p.start_date, p.maintenance FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key) x
