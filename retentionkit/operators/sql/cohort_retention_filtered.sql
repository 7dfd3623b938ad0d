-- Cohort curves: quarter grain, tenure 0 to 12, countries DE and GB, cohorts 2019 to 2023.
SELECT CAST(date_trunc('quarter', cohort_month) AS DATE) AS cohort_group,
       months_since_acquisition,
       count(*) FILTER (WHERE is_active) AS active_customers,
       count(*) AS eligible_customers,
       CAST(count(*) FILTER (WHERE is_active) AS DOUBLE) / count(*) * 100 AS retention_pct
FROM {{monthly_activity}}
WHERE months_since_acquisition BETWEEN 0 AND 12
  AND customer_country IN ('DE', 'GB')
  AND cohort_month BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
GROUP BY ALL
