-- Day totals, one acquisition per customer, dense months.
WITH m AS (SELECT * FROM {{monthly_activity}}),
per_customer AS (
    SELECT customer_id,
           count(*) FILTER (WHERE is_acquisition) AS acq,
           count(DISTINCT month_start_date) AS months,
           min(cohort_month) AS cohort
    FROM m GROUP BY customer_id
)
SELECT 'day_total' AS "check",
       (SELECT count(*) FROM m WHERE active_days + non_active_days <> day(last_day(month_start_date))) AS violations
UNION ALL
SELECT 'one_acquisition', (SELECT count(*) FROM per_customer WHERE acq <> 1)
UNION ALL
SELECT 'dense_months',
       (SELECT count(*) FROM per_customer
         WHERE months <> date_diff('month', greatest(cohort, DATE '2015-01-01'), DATE '2024-07-01') + 1)
