-- Mart rows where the customer churns.
SELECT customer_id, month_start_date AS churn_month,
       CAST(month_start_date - INTERVAL 1 MONTH AS DATE) AS last_active_month,
       months_since_acquisition, cohort_month, customer_country, taxonomy_business_category_group
FROM {{monthly_activity}}
WHERE is_churn
