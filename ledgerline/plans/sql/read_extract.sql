SELECT nullif(sls_ord_num, '') AS sls_ord_num, nullif(sls_prd_key, '') AS sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price FROM crm_sales_details
