SELECT product_id, product_name, cost, price, product_line, subcategory, start_date,
       CAST(12 * (2025 - year(start_date)) + 1 - month(start_date) AS INTEGER) AS product_age, maintenance,
       total_customers, total_orders, total_quantity_sold, total_sales,
       CASE WHEN total_sales >= 500000 THEN 'High-performer' WHEN total_sales >= 200000 THEN 'Mid-Range'
            ELSE 'low-performer' END AS product_performance,
       CASE WHEN total_orders = 0 THEN 0 ELSE CAST(trunc(total_sales / total_orders) AS BIGINT) END AS avg_order_revenue,
       first_order_date, last_order_date, lifespan,
       CASE WHEN lifespan = 0 THEN total_sales ELSE CAST(trunc(total_sales / lifespan) AS BIGINT) END AS average_monthly_revenue,
       CAST(12 * (2025 - year(last_order_date)) + 1 - month(last_order_date) AS INTEGER) AS recency
FROM (
    SELECT p.product_id, p.product_name, p.cost, f.price, p.product_line, p.subcategory, p.start_date, p.maintenance,
           count(DISTINCT f.customer_key) AS total_customers, count(DISTINCT f.order_number) AS total_orders,
           CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
           min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
           CAST(12 * (year(max(f.order_date)) - year(min(f.order_date))) + month(max(f.order_date)) - month(min(f.order_date)) AS INTEGER) AS lifespan
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY p.product_id, p.product_name, p.cost, f.price, p.product_line, p.subcategory, p.start_date, p.maintenance
) g
