-- Mart rows and flags by month, cohort month, country and category.
SELECT month_start_date, cohort_month, customer_country, taxonomy_business_category_group,
       any_value(months_since_acquisition) AS months_since_acquisition,
       count(*) AS eligible_customers,
       count(*) FILTER (WHERE is_active) AS active_customers,
       count(*) FILTER (WHERE is_acquisition) AS new_customers,
       count(*) FILTER (WHERE is_reactivation) AS reactivated_customers,
       count(*) FILTER (WHERE is_churn) AS churned_customers
FROM {{monthly_activity}}
GROUP BY month_start_date, cohort_month, customer_country, taxonomy_business_category_group
