SELECT * FROM (SELECT d.customer_key, d.first_name, d.last_name, count(DISTINCT f.order_number) AS total_orders FROM fact_sales f LEFT JOIN dim_customers d ON f.customer_key = d.customer_key GROUP BY d.customer_key, d.first_name, d.last_name) g ORDER BY total_orders ASC NULLS FIRST, customer_key ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST LIMIT 3
