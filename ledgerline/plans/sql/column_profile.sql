SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, 1 AS ordinal_position, 'bigint' AS data_type, count(*) - count(customer_key) AS null_count FROM dim_customers
UNION ALL SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 2 AS ordinal_position, 'bigint' AS data_type, count(*) - count(customer_id) AS null_count FROM dim_customers
UNION ALL SELECT 'dim_customers' AS table_name, 'customer_number' AS column_name, 3 AS ordinal_position, 'string' AS data_type, count(*) - count(customer_number) AS null_count FROM dim_customers
UNION ALL SELECT 'dim_customers' AS table_name, 'first_name' AS column_name, 4 AS ordinal_position, 'string' AS data_type, count(*) - count(first_name) AS null_count FROM dim_customers
UNION ALL SELECT 'dim_customers' AS table_name, 'last_name' AS column_name, 5 AS ordinal_position, 'string' AS data_type, count(*) - count(last_name) AS null_count FROM dim_customers
UNION ALL SELECT 'dim_customers' AS table_name, 'country' AS column_name, 6 AS ordinal_position, 'string' AS data_type, count(*) - count(country) AS null_count FROM dim_customers
UNION ALL SELECT 'dim_customers' AS table_name, 'marital_status' AS column_name, 7 AS ordinal_position, 'string' AS data_type, count(*) - count(marital_status) AS null_count FROM dim_customers
UNION ALL SELECT 'dim_customers' AS table_name, 'gender' AS column_name, 8 AS ordinal_position, 'string' AS data_type, count(*) - count(gender) AS null_count FROM dim_customers
UNION ALL SELECT 'dim_customers' AS table_name, 'birthdate' AS column_name, 9 AS ordinal_position, 'date' AS data_type, count(*) - count(birthdate) AS null_count FROM dim_customers
UNION ALL SELECT 'dim_customers' AS table_name, 'create_date' AS column_name, 10 AS ordinal_position, 'date' AS data_type, count(*) - count(create_date) AS null_count FROM dim_customers
UNION ALL SELECT 'dim_products' AS table_name, 'product_key' AS column_name, 1 AS ordinal_position, 'bigint' AS data_type, count(*) - count(product_key) AS null_count FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'product_id' AS column_name, 2 AS ordinal_position, 'bigint' AS data_type, count(*) - count(product_id) AS null_count FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'product_number' AS column_name, 3 AS ordinal_position, 'string' AS data_type, count(*) - count(product_number) AS null_count FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'product_name' AS column_name, 4 AS ordinal_position, 'string' AS data_type, count(*) - count(product_name) AS null_count FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'category_id' AS column_name, 5 AS ordinal_position, 'string' AS data_type, count(*) - count(category_id) AS null_count FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'category' AS column_name, 6 AS ordinal_position, 'string' AS data_type, count(*) - count(category) AS null_count FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'subcategory' AS column_name, 7 AS ordinal_position, 'string' AS data_type, count(*) - count(subcategory) AS null_count FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'maintenance' AS column_name, 8 AS ordinal_position, 'string' AS data_type, count(*) - count(maintenance) AS null_count FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'cost' AS column_name, 9 AS ordinal_position, 'int' AS data_type, count(*) - count(cost) AS null_count FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'product_line' AS column_name, 10 AS ordinal_position, 'string' AS data_type, count(*) - count(product_line) AS null_count FROM dim_products
UNION ALL SELECT 'dim_products' AS table_name, 'start_date' AS column_name, 11 AS ordinal_position, 'date' AS data_type, count(*) - count(start_date) AS null_count FROM dim_products
UNION ALL SELECT 'fact_sales' AS table_name, 'order_number' AS column_name, 1 AS ordinal_position, 'string' AS data_type, count(*) - count(order_number) AS null_count FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'product_key' AS column_name, 2 AS ordinal_position, 'bigint' AS data_type, count(*) - count(product_key) AS null_count FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'customer_key' AS column_name, 3 AS ordinal_position, 'bigint' AS data_type, count(*) - count(customer_key) AS null_count FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'order_date' AS column_name, 4 AS ordinal_position, 'date' AS data_type, count(*) - count(order_date) AS null_count FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'shipping_date' AS column_name, 5 AS ordinal_position, 'date' AS data_type, count(*) - count(shipping_date) AS null_count FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'due_date' AS column_name, 6 AS ordinal_position, 'date' AS data_type, count(*) - count(due_date) AS null_count FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'sales_amount' AS column_name, 7 AS ordinal_position, 'int' AS data_type, count(*) - count(sales_amount) AS null_count FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'quantity' AS column_name, 8 AS ordinal_position, 'int' AS data_type, count(*) - count(quantity) AS null_count FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'price' AS column_name, 9 AS ordinal_position, 'int' AS data_type, count(*) - count(price) AS null_count FROM fact_sales
