-- Dense customer x month grid from cohort month through 2024-07.
WITH f AS (
    SELECT customer_id, min(subscription_period_start_date) AS first_active_date
    FROM {{subscription_periods}} GROUP BY customer_id
),
months AS (
    SELECT CAST(m AS DATE) AS month_start_date
    FROM range(DATE '2015-01-01', DATE '2024-08-01', INTERVAL 1 MONTH) t(m)
)
SELECT f.customer_id, m.month_start_date, f.first_active_date,
       CAST(date_trunc('month', f.first_active_date) AS DATE) AS cohort_month,
       CAST(day(last_day(m.month_start_date)) AS BIGINT) AS days_in_month
FROM f JOIN months m ON m.month_start_date >= CAST(date_trunc('month', f.first_active_date) AS DATE)
WHERE f.first_active_date IS NOT NULL
