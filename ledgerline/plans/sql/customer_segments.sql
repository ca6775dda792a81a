SELECT customer_key, total_spending, lifespan,
       CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan <= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'NEW' END AS customer_segment
FROM (SELECT f.customer_key, CAST(sum(f.sales_amount) AS BIGINT) AS total_spending,
           CAST(12 * (year(max(f.order_date)) - year(min(f.order_date))) + month(max(f.order_date)) - month(min(f.order_date)) AS INTEGER) AS lifespan
    FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY f.customer_key) g
