-- Activity per customer within 2024-01-01 .. 2024-06-30.
WITH w AS (
    SELECT * FROM {{period_day_rows}}
    WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
)
SELECT customer_id, count(DISTINCT date_day) AS active_days, min(date_day) AS first_active_day,
       max(date_day) AS last_active_day, count(DISTINCT subscription_id) AS subscriptions
FROM w GROUP BY customer_id
