-- Cohort size and actives at months 1, 3, 6 and 12.
SELECT cohort_month, customer_country, taxonomy_business_category_group,
       count(*) FILTER (WHERE is_acquisition) AS acquired,
       count(*) FILTER (WHERE months_since_acquisition = 1 AND is_active) AS active_m1,
       count(*) FILTER (WHERE months_since_acquisition = 3 AND is_active) AS active_m3,
       count(*) FILTER (WHERE months_since_acquisition = 6 AND is_active) AS active_m6,
       count(*) FILTER (WHERE months_since_acquisition = 12 AND is_active) AS active_m12,
       count(*) FILTER (WHERE months_since_acquisition = 12) AS reached_m12
FROM {{monthly_activity}}
GROUP BY ALL
