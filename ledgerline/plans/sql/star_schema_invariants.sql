SELECT invariant, CASE WHEN invariant = 'fact_covers_silver' THEN detail >= 0 ELSE detail = 0 END AS holds, detail FROM (
SELECT 'customer_keys_dense' AS invariant, (SELECT count(*) FROM dim_customers) - (SELECT count(DISTINCT customer_key) FROM dim_customers WHERE customer_key BETWEEN 1 AND (SELECT count(*) FROM dim_customers)) AS detail
UNION ALL SELECT 'product_keys_dense', (SELECT count(*) FROM dim_products) - (SELECT count(DISTINCT product_key) FROM dim_products WHERE product_key BETWEEN 1 AND (SELECT count(*) FROM dim_products))
UNION ALL SELECT 'fact_covers_silver', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'fact_customer_keys_known', (SELECT count(*) FROM fact_sales f WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key))
UNION ALL SELECT 'fact_product_keys_known', (SELECT count(*) FROM fact_sales f WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key))
UNION ALL SELECT 'category_totals_add_up', CAST(coalesce((SELECT sum(t) FROM (SELECT sum(f.sales_amount) AS t FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category) c), 0) - coalesce((SELECT sum(sales_amount) FROM fact_sales), 0) AS BIGINT)
UNION ALL SELECT 'customer_ids_unique', (SELECT count(*) - count(DISTINCT customer_id) FROM dim_customers)
) i
