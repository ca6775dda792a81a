SELECT count(order_number) AS total_orders, count(DISTINCT order_number) AS distinct_orders FROM fact_sales
