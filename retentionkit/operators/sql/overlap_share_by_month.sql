-- Per month: active customers and those with two or more subscriptions on one day.
WITH d AS (
    SELECT customer_id, date_day, count(DISTINCT subscription_id) AS n
    FROM {{period_day_rows}}
    WHERE customer_id IS NOT NULL AND date_day BETWEEN DATE '2015-01-01' AND DATE '2024-07-24'
    GROUP BY ALL
),
m AS (
    SELECT customer_id, CAST(date_trunc('month', date_day) AS DATE) AS month_start_date, max(n) AS most
    FROM d GROUP BY ALL
)
SELECT month_start_date, count(*) AS active_customers, count(*) FILTER (WHERE most >= 2) AS overlapping_customers,
       CAST(count(*) FILTER (WHERE most >= 2) AS DOUBLE) / count(*) AS share
FROM m GROUP BY month_start_date
