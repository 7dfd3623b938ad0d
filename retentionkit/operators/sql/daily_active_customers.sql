-- Customers (NULL id as one) and covering periods per day up to 2024-07-24.
SELECT date_day,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS active_customers,
       count(*) AS covering_periods
FROM {{period_day_rows}}
WHERE date_day BETWEEN DATE '2015-01-01' AND DATE '2024-07-24'
GROUP BY date_day
