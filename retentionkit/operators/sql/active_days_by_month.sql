-- Distinct covered days per customer and calendar month.
SELECT customer_id, CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
       count(DISTINCT date_day) AS active_days
FROM {{period_day_rows}}
WHERE date_day BETWEEN DATE '2015-01-01' AND DATE '2029-12-31'
GROUP BY ALL
