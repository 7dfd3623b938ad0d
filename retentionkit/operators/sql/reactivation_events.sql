-- Mart rows where the customer reactivates.
SELECT customer_id, month_start_date AS reactivation_month, active_days,
       months_since_acquisition, cohort_month, customer_country, taxonomy_business_category_group
FROM {{monthly_activity}}
WHERE is_reactivation
