SELECT d.customer_key, d.customer_id, d.customer_number, d.first_name, d.last_name, d.country,
       d.marital_status, r.gender_fallback AS gender, d.birthdate, d.create_date
FROM (SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
             first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
             marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST,
             create_date ASC NULLS FIRST) AS customer_key, *
      FROM customer_rows) r
JOIN dim_customers d ON d.customer_key = r.customer_key
