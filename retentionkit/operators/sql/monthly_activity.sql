-- The mart: core rows with country and category from the customer dimension.
SELECT
    m.customer_id,
    m.month_start_date,
    m.first_active_date,
    m.cohort_month,
    m.months_since_acquisition,
    d.customer_country,
    d.taxonomy_business_category_group,
    m.active_days,
    m.non_active_days,
    m.is_active,
    m.is_acquisition,
    m.is_reactivation,
    m.is_churn
FROM {{monthly_activity_core}} m
LEFT JOIN {{dim_customer}} d ON m.customer_id = d.customer_id
