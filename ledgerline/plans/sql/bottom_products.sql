SELECT * FROM (SELECT d.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue FROM fact_sales f LEFT JOIN dim_products d ON f.product_key = d.product_key GROUP BY d.product_name) g ORDER BY total_revenue ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
