SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
       NOT EXISTS (SELECT 1 FROM dim_products p WHERE upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key))) AS missing_product,
       NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id) AS missing_customer
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key)))
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)
