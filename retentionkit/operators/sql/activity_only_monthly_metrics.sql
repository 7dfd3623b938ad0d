-- Monthly trend over the mart before attributes are attached.
WITH counts AS (
    SELECT month_start_date,
           count(*) FILTER (WHERE is_active) AS active_customers,
           count(*) FILTER (WHERE is_acquisition) AS new_customers,
           count(*) FILTER (WHERE is_reactivation) AS reactivated_customers,
           count(*) FILTER (WHERE is_churn) AS churned_customers
    FROM {{monthly_activity_core}}
    GROUP BY month_start_date
),
lagged AS (SELECT *, lag(active_customers) OVER (ORDER BY month_start_date) AS prior FROM counts)
SELECT month_start_date, active_customers, new_customers, reactivated_customers, churned_customers,
       CAST(active_customers - new_customers - reactivated_customers AS DOUBLE) / nullif(prior, 0) AS retention_rate,
       CAST(churned_customers AS DOUBLE) / nullif(prior, 0) AS churn_rate,
       CAST(new_customers AS DOUBLE) / nullif(active_customers, 0) AS acquisition_rate,
       CAST(reactivated_customers AS DOUBLE) / nullif(active_customers, 0) AS reactivation_rate
FROM lagged
