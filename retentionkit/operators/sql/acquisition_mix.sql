-- New customers per month and category, with shares of the month.
WITH c AS (
    SELECT month_start_date, taxonomy_business_category_group, count(*) AS new_customers
    FROM {{monthly_activity}}
    WHERE is_acquisition
    GROUP BY ALL
)
SELECT month_start_date, taxonomy_business_category_group, new_customers,
       CAST(new_customers AS DOUBLE) / sum(new_customers) OVER (PARTITION BY month_start_date) AS share
FROM c
