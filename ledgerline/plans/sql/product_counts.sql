SELECT count(product_key) AS total_products, count(DISTINCT product_name) AS distinct_products FROM dim_products
