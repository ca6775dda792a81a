SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Sales', CAST(trunc(sum(sales_amount) / count(sales_amount)) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total Orders', count(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total Products', count(product_key) FROM dim_products
UNION ALL SELECT 'Total Customers', count(customer_key) FROM dim_customers
UNION ALL SELECT 'Total customers who ordered', count(DISTINCT customer_key) FROM fact_sales
