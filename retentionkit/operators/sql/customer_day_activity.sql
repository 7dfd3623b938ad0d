-- Customer x covered day with the number of covering periods.
SELECT customer_id, date_day, CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
       count(*) AS covering_periods
FROM {{period_day_rows}}
WHERE date_day BETWEEN DATE '2015-01-01' AND DATE '2029-12-31'
GROUP BY ALL
