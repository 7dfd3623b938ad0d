-- Periods expanded to the calendar days they cover.
SELECT customer_id, subscription_id, subscription_period_start_date, date_day,
       CAST(date_trunc('month', date_day) AS DATE) AS month_start_date
FROM {{period_day_rows}}
WHERE date_day BETWEEN DATE '2015-01-01' AND DATE '2029-12-31'
