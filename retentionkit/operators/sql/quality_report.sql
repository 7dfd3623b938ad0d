-- Failure counts of the eleven assertions.
WITH dim AS (SELECT * FROM {{dim_customer}}),
fct AS (SELECT * FROM {{subscription_periods}}),
mart AS (SELECT * FROM {{monthly_activity}})
SELECT 1 AS check_id, 'stg_customers' AS model,
       (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                              GROUP BY customer_id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 2, 'stg_customers', (SELECT count(*) FROM customers WHERE customer_id IS NULL)
UNION ALL SELECT 3, 'stg_acq_orders',
       (SELECT count(*) FROM (SELECT customer_id FROM acq_orders WHERE customer_id IS NOT NULL
                              GROUP BY customer_id HAVING count(*) > 1))
UNION ALL SELECT 4, 'stg_acq_orders', (SELECT count(*) FROM acq_orders WHERE customer_id IS NULL)
UNION ALL SELECT 5, 'stg_activity', (SELECT count(*) FROM activity WHERE to_date < from_date)
UNION ALL SELECT 6, 'stg_activity',
       (SELECT count(*) FROM (SELECT 1 FROM activity GROUP BY customer_id, subscription_id, from_date, to_date
                              HAVING count(*) > 1))
UNION ALL SELECT 7, 'stg_activity', (SELECT count(*) FROM activity WHERE subscription_id IS NULL)
UNION ALL SELECT 8, 'dim_customer',
       (SELECT count(*) FROM (SELECT customer_id FROM dim WHERE customer_id IS NOT NULL
                              GROUP BY customer_id HAVING count(*) > 1))
UNION ALL SELECT 9, 'dim_customer', (SELECT count(*) FROM dim WHERE customer_id IS NULL)
UNION ALL SELECT 10, 'fct_customer_subscription_period',
       (SELECT count(*) FROM (SELECT 1 FROM fct GROUP BY customer_id, subscription_id, subscription_period_start_date
                              HAVING count(*) > 1))
UNION ALL SELECT 11, 'fct_customer_monthly_activity',
       (SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY customer_id, month_start_date HAVING count(*) > 1))
