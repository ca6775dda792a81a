SELECT min(birthdate) AS oldest_birthdate, CAST(2025 - year(min(birthdate)) AS INTEGER) AS oldest_age,
       max(birthdate) AS youngest_birthdate, CAST(2025 - year(max(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers
