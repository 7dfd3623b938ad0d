-- Opening active + new + reactivated - churned against the closing active count.
WITH m AS (SELECT * FROM {{monthly_metrics}}),
b AS (SELECT *, lag(active_customers) OVER (ORDER BY month_start_date) AS opening_active FROM m)
SELECT month_start_date, opening_active, new_customers, reactivated_customers, churned_customers,
       active_customers AS closing_active,
       active_customers - (opening_active + new_customers + reactivated_customers - churned_customers) AS residual
FROM b
