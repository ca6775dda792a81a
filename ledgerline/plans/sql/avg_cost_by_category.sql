SELECT category, CAST(trunc(sum(cost) / count(cost)) AS BIGINT) AS average_cost FROM dim_products GROUP BY category ORDER BY average_cost DESC NULLS LAST
