SELECT category, total_sales, overall_sales,
       concat(coalesce(regexp_replace(regexp_replace(CAST(CAST(round(CAST(total_sales AS DECIMAL(38, 0)) * 100 / nullif(overall_sales, 0), 2) AS DECIMAL(38, 2)) AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', ''), ''), '%') AS percentage_of_total
FROM (SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
      FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category) c) s
ORDER BY total_sales ASC NULLS FIRST
