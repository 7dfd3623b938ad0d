-- Sorted distinct countries and categories of the mart, and its month bounds.
SELECT list_sort(list(DISTINCT customer_country) FILTER (WHERE customer_country IS NOT NULL)) AS countries,
       list_sort(list(DISTINCT taxonomy_business_category_group)
                 FILTER (WHERE taxonomy_business_category_group IS NOT NULL)) AS categories,
       min(month_start_date) AS min_month,
       max(month_start_date) AS max_month
FROM {{monthly_activity}}
