-- Active customers not covered by any period on 2024-07-24.
WITH p AS (SELECT * FROM {{subscription_periods}}),
active AS (
    SELECT customer_id, min(customer_join_date) AS customer_join_date
    FROM {{dim_customer}}
    WHERE customer_status = 'Active' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT a.customer_id, a.customer_join_date,
       (SELECT max(subscription_period_end_date) FROM p WHERE p.customer_id = a.customer_id) AS latest_end,
       (SELECT min(subscription_period_start_date) FROM p
         WHERE p.customer_id = a.customer_id AND subscription_period_start_date > DATE '2024-07-24') AS next_start
FROM active a
WHERE NOT EXISTS (
    SELECT 1 FROM p WHERE p.customer_id = a.customer_id
      AND subscription_period_start_date <= DATE '2024-07-24' AND DATE '2024-07-24' <= subscription_period_end_date)
