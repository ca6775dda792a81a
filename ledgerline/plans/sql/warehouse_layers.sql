-- Silver and gold layers over the six raw extracts, as common table expressions.
-- Every query file in this folder is a SELECT over these names.
silver_customers AS (
    SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
           CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
           CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
           cst_create_date, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                     cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL
    ) ranked
    WHERE rn = 1
),
silver_products AS (
    SELECT prd_id, replace(substring(raw_key, 1, 5), '-', '_') AS cat_id, substring(raw_key, 7) AS prd_key, prd_nm,
           coalesce(prd_cost, 0) AS prd_cost,
           CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other sales'
                WHEN 'T' THEN 'Touring' ELSE 'na' END AS prd_line,
           CAST(prd_start_dt AS DATE) AS prd_start_dt,
           CAST(lead(prd_start_dt) OVER (PARTITION BY raw_key ORDER BY prd_start_dt, prd_id) AS DATE) - 1 AS prd_end_dt,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM (SELECT prd_id, prd_key AS raw_key, prd_nm, prd_cost, prd_line, prd_start_dt FROM crm_prd_info) p
),
silver_sales AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
                THEN CAST(abs(CAST(sls_quantity AS BIGINT)) * abs(CAST(sls_price AS BIGINT)) AS INTEGER)
                ELSE abs(sls_sales) END AS sls_sales,
           sls_quantity,
           CASE WHEN sls_price IS NULL OR sls_price <= 0
                THEN CAST(abs(CAST(sls_sales AS BIGINT)) // nullif(abs(CAST(sls_quantity AS BIGINT)), 0) AS INTEGER)
                ELSE sls_price END AS sls_price,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM crm_sales_details
),
silver_demographics AS (
    SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
           CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
           CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
                WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_cust_az12
),
silver_locations AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
                WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
                WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
                ELSE trim(cntry) END AS cntry,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_loc_a101
),
silver_categories AS (
    SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
),
customer_rows AS (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr <> 'na' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
           CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender_fallback,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
    LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
),
dim_customers AS (
    SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
               first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
               marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST,
               create_date ASC NULLS FIRST) AS customer_key,
           customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
    FROM customer_rows
),
dim_products AS (
    SELECT row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_key ASC NULLS FIRST, p.prd_id ASC NULLS FIRST,
               p.prd_nm ASC NULLS FIRST, p.cat_id ASC NULLS FIRST, k.cat ASC NULLS FIRST, k.subcat ASC NULLS FIRST,
               k.maintenance ASC NULLS FIRST, p.prd_cost ASC NULLS FIRST, p.prd_line ASC NULLS FIRST) AS product_key,
           p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
           k.cat AS category, k.subcat AS subcategory, k.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
           p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id)) = upper(rtrim(k.id))
    WHERE p.prd_end_dt IS NULL
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
           s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
           s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
    LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
