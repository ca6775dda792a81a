, costed AS (
  SELECT v.prd_id, v.prd_key, v.prd_cost, s.sls_quantity, s.sls_sales
  FROM silver_sales s LEFT JOIN silver_products v
    ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(v.prd_key)) AND s.sls_order_dt BETWEEN v.prd_start_dt AND coalesce(v.prd_end_dt, DATE '9999-12-31')
)
SELECT prd_id, prd_key AS product_number, prd_cost AS cost,
  CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(prd_cost * sum(sls_quantity) AS BIGINT) AS total_cost, CAST(sum(sls_sales) - prd_cost * sum(sls_quantity) AS BIGINT) AS gross_margin
FROM costed GROUP BY prd_id, prd_key, prd_cost
