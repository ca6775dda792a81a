SELECT 'erp_cust_az12' AS table_name, cid, count(*) AS row_count FROM silver_demographics GROUP BY cid HAVING count(*) > 1
UNION ALL SELECT 'erp_loc_a101', cid, count(*) FROM silver_locations GROUP BY cid HAVING count(*) > 1
