-- Customer dimension as of 2024-07-24.
WITH bounds AS (
    SELECT customer_id,
           min(subscription_period_start_date) AS join_date,
           max(subscription_period_end_date) AS last_end
    FROM {{subscription_periods}}
    GROUP BY customer_id
)
SELECT
    c.customer_id,
    c.customer_country,
    a.taxonomy_business_category_group,
    b.join_date AS customer_join_date,
    CASE WHEN b.join_date IS NULL THEN 'Inactive'
         WHEN DATE '2024-07-24' <= b.last_end THEN 'Active'
         ELSE 'Expired' END AS customer_status
FROM customers c
LEFT JOIN acq_orders a ON c.customer_id = a.customer_id
LEFT JOIN bounds b ON c.customer_id = b.customer_id
