SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'UNDER 20' WHEN age BETWEEN 20 AND 29 THEN '20 - 29'
            WHEN age BETWEEN 30 AND 39 THEN '30 - 39' WHEN age BETWEEN 40 AND 49 THEN '40 - 49'
            ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan <= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'NEW' END AS customer_segment,
       last_order_date,
       CAST(12 * (2025 - year(last_order_date)) + 1 - month(last_order_date) AS INTEGER) AS recency,
       total_orders, total_sales, total_quantity, total_products, lifespan,
       CASE WHEN total_sales = 0 THEN 0 ELSE CAST(trunc(total_sales / total_orders) AS BIGINT) END AS avg_order_value,
       CASE WHEN lifespan = 0 THEN total_sales ELSE CAST(trunc(total_sales / lifespan) AS BIGINT) END AS avg_monthly_spend
FROM (
    SELECT f.customer_key, c.customer_number,
           concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
           CAST(2025 - year(c.birthdate) AS INTEGER) AS age,
           count(DISTINCT f.order_number) AS total_orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.product_key) AS total_products,
           max(f.order_date) AS last_order_date,
           CAST(12 * (year(max(f.order_date)) - year(min(f.order_date))) + month(max(f.order_date)) - month(min(f.order_date)) AS INTEGER) AS lifespan
    FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
    WHERE f.order_date IS NOT NULL
    GROUP BY f.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate
) g
