SELECT * FROM (
WITH lines AS (SELECT customer_key, date_trunc('month', order_date)::DATE AS month, sales_amount FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
firsts AS (SELECT customer_key, min(month) AS cohort_month FROM lines GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since_first, any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_key) AS active_customers, count(DISTINCT customer_key) / any_value(cohort_customers) AS active_share, sum(sales_amount)::BIGINT AS total_sales
FROM lines JOIN firsts USING (customer_key) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
)
