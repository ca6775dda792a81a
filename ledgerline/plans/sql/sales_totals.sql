SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(trunc(sum(sales_amount) / count(sales_amount)) AS BIGINT) AS average_selling_price
FROM fact_sales
