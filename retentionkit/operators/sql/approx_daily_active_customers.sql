-- Distinct non-NULL customers per day up to 2024-07-24 (exact).
SELECT date_day, count(DISTINCT customer_id) AS active_customers_estimate
FROM {{period_day_rows}}
WHERE date_day BETWEEN DATE '2015-01-01' AND DATE '2024-07-24' AND customer_id IS NOT NULL
GROUP BY date_day
