SELECT customer_key, first_name, total_revenue, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_key ASC NULLS FIRST, first_name ASC NULLS FIRST) AS INTEGER) AS rank_customers FROM (SELECT d.customer_key, d.first_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue FROM fact_sales f LEFT JOIN dim_customers d ON f.customer_key = d.customer_key GROUP BY d.customer_key, d.first_name) g ORDER BY total_revenue DESC NULLS LAST, customer_key ASC NULLS FIRST, first_name ASC NULLS FIRST LIMIT 10
