-- The latest month of the monthly trend.
SELECT month_start_date, active_customers, retention_rate, churn_rate, acquisition_rate
FROM {{monthly_metrics}}
ORDER BY month_start_date DESC
LIMIT 1
