SELECT (SELECT count(customer_key) FROM dim_customers) AS total_customers, (SELECT count(DISTINCT customer_key) FROM fact_sales) AS ordering_customers
