SELECT order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY order_date
