-- Staged activity: the raw rows, typed, unchanged.
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(subscription_id AS BIGINT) AS subscription_id,
       CAST(from_date AS DATE) AS from_date, CAST(to_date AS DATE) AS to_date
FROM activity
