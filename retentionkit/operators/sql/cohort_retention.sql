-- Cohort curves: year grain, tenure 0 to 24.
SELECT CAST(date_trunc('year', cohort_month) AS DATE) AS cohort_group,
       months_since_acquisition,
       count(*) FILTER (WHERE is_active) AS active_customers,
       count(*) AS eligible_customers,
       CAST(count(*) FILTER (WHERE is_active) AS DOUBLE) / count(*) * 100 AS retention_pct
FROM {{monthly_activity}}
WHERE months_since_acquisition BETWEEN 0 AND 24
GROUP BY ALL
