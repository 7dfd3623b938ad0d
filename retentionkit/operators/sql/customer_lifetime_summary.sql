-- One line per customer over the mart.
SELECT customer_id, min(first_active_date) AS first_active_date, min(cohort_month) AS cohort_month,
       count(DISTINCT month_start_date) AS months_tracked,
       count(*) FILTER (WHERE is_active) AS active_months,
       CAST(sum(active_days) AS BIGINT) AS total_active_days,
       count(*) FILTER (WHERE is_churn) AS churns,
       count(*) FILTER (WHERE is_reactivation) AS reactivations,
       max(month_start_date) FILTER (WHERE is_active) AS last_active_month
FROM {{monthly_activity_core}}
GROUP BY customer_id
