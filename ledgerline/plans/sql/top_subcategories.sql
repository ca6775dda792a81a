SELECT * FROM (SELECT d.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue FROM fact_sales f LEFT JOIN dim_products d ON f.product_key = d.product_key GROUP BY d.subcategory) g ORDER BY total_revenue DESC NULLS LAST, subcategory ASC NULLS FIRST LIMIT 5
