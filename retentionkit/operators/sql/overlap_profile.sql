-- Customers by their greatest number of concurrent subscriptions on a day.
WITH d AS (
    SELECT customer_id, date_day, count(DISTINCT subscription_id) AS n
    FROM {{period_day_rows}}
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
c AS (SELECT customer_id, max(n) AS max_concurrent FROM d GROUP BY customer_id)
SELECT max_concurrent, count(*) AS customers, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY max_concurrent
