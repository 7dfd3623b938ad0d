-- Staged customers: the raw rows, typed, unchanged.
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(customer_country AS VARCHAR) AS customer_country
FROM customers
