, kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS n
    FROM crm_cust_info WHERE cst_id IS NOT NULL) WHERE n = 1
), raw_ends AS (
  SELECT prd_line, prd_cost, CAST(prd_end_dt AS DATE) AS sent, CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS DATE) - 1 AS derived FROM crm_prd_info
), pairs AS (
  SELECT r.sls_sales AS raw_sales, r.sls_price AS raw_price, s.* FROM crm_sales_details r POSITIONAL JOIN silver_sales s
), counted AS (
  SELECT 'crm_cust_info' AS table_name, 'no_customer_id' AS repair, count(*) FILTER (cst_id IS NULL) AS rows_affected, count(*) AS total_rows FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'superseded', (SELECT count(*) FROM crm_cust_info WHERE cst_id IS NOT NULL) - count(*), (SELECT count(*) FROM crm_cust_info) FROM kept
  UNION ALL SELECT 'crm_cust_info', 'trimmed_name', count(*) FILTER (cst_firstname <> trim(cst_firstname) OR cst_lastname <> trim(cst_lastname)), (SELECT count(*) FROM crm_cust_info) FROM kept
  UNION ALL SELECT 'crm_cust_info', 'unknown_marital_status', count(*) FILTER (coalesce(upper(trim(cst_marital_status)), '') NOT IN ('M', 'S')), (SELECT count(*) FROM crm_cust_info) FROM kept
  UNION ALL SELECT 'crm_cust_info', 'unknown_gender', count(*) FILTER (coalesce(upper(trim(cst_gndr)), '') NOT IN ('M', 'F')), (SELECT count(*) FROM crm_cust_info) FROM kept
  UNION ALL SELECT 'crm_prd_info', 'missing_cost', count(*) FILTER (prd_cost IS NULL), count(*) FROM raw_ends
  UNION ALL SELECT 'crm_prd_info', 'unknown_line', count(*) FILTER (coalesce(upper(trim(prd_line)), '') NOT IN ('M', 'R', 'S', 'T')), count(*) FROM raw_ends
  UNION ALL SELECT 'crm_prd_info', 'end_date_replaced', count(*) FILTER (sent IS DISTINCT FROM derived), count(*) FROM raw_ends
  UNION ALL SELECT 'crm_sales_details', 'unusable_date', count(*) FILTER (sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL), count(*) FROM silver_sales
  UNION ALL SELECT 'crm_sales_details', 'amount_repaired', count(*) FILTER (raw_sales IS DISTINCT FROM sls_sales), count(*) FROM pairs
  UNION ALL SELECT 'crm_sales_details', 'price_repaired', count(*) FILTER (raw_price IS DISTINCT FROM sls_price), count(*) FROM pairs
  UNION ALL SELECT 'erp_cust_az12', 'future_birth_date', count(*) FILTER (bdate > DATE '2025-01-01'), count(*) FROM erp_cust_az12
  UNION ALL SELECT 'erp_cust_az12', 'unknown_gender', count(*) FILTER (gen = 'n/a'), count(*) FROM silver_demographics
  UNION ALL SELECT 'erp_loc_a101', 'unknown_country', count(*) FILTER (cntry = 'n/a'), count(*) FROM silver_locations
)
SELECT table_name, repair, CAST(rows_affected AS BIGINT) AS rows_affected, CAST(total_rows AS BIGINT) AS total_rows FROM counted
