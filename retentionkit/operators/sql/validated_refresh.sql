-- The mart over the raw rows that pass the data checks, each once.
WITH customers AS (
    SELECT DISTINCT * FROM main.customers WHERE customer_id IN
        (SELECT customer_id FROM (SELECT DISTINCT * FROM main.customers) GROUP BY customer_id HAVING count(*) = 1)
),
acq_orders AS (
    SELECT DISTINCT * FROM main.acq_orders WHERE customer_id IN
        (SELECT customer_id FROM (SELECT DISTINCT * FROM main.acq_orders) GROUP BY customer_id HAVING count(*) = 1)
),
activity AS (
    SELECT DISTINCT * FROM main.activity WHERE subscription_id IS NOT NULL AND (to_date >= from_date) IS NOT FALSE
)
SELECT * FROM {{monthly_activity}}
