SELECT * FROM (
WITH items AS (SELECT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details WHERE sls_prd_key IS NOT NULL),
pairs AS (SELECT a.p, b.p AS companion, count(DISTINCT a.o) AS shared FROM items a JOIN items b ON a.o = b.o AND a.p <> b.p GROUP BY a.p, b.p)
SELECT p AS product_number, row_number() OVER (PARTITION BY p ORDER BY shared DESC, companion)::INT AS companion_rank, companion AS companion_number, shared AS shared_orders, (SELECT count(DISTINCT o) FROM items i WHERE i.p = pairs.p) AS product_orders
FROM pairs QUALIFY companion_rank <= 5
)
