-- Weekly cohort curves over weeks 0..26 from each customer's first start.
WITH f AS (
    SELECT customer_id, min(subscription_period_start_date) AS first_active_date
    FROM {{subscription_periods}} GROUP BY customer_id
),
c AS (
    SELECT customer_id, CAST(first_active_date - CAST(isodow(first_active_date) - 1 AS INTEGER) AS DATE) AS cohort_week
    FROM f WHERE first_active_date IS NOT NULL
),
e AS (
    SELECT c.customer_id, c.cohort_week, w AS weeks_since_acquisition
    FROM c, range(0, 27) t(w)
    WHERE c.cohort_week + CAST(7 * w AS INTEGER) <= DATE '2024-07-24'
),
a AS (
    SELECT DISTINCT c.customer_id, CAST(date_diff('day', c.cohort_week, d.date_day) // 7 AS BIGINT) AS w
    FROM c JOIN {{period_day_rows}} d ON d.customer_id IS NOT DISTINCT FROM c.customer_id
    WHERE d.date_day >= c.cohort_week
)
SELECT e.cohort_week, CAST(e.weeks_since_acquisition AS BIGINT) AS weeks_since_acquisition,
       count(a.w) AS active_customers, count(*) AS eligible_customers,
       CAST(count(a.w) AS DOUBLE) / count(*) * 100 AS retention_pct
FROM e LEFT JOIN a ON a.customer_id IS NOT DISTINCT FROM e.customer_id AND a.w = e.weeks_since_acquisition
GROUP BY ALL
