-- The four rates per month in long form, in percent.
WITH m AS (SELECT * FROM {{monthly_metrics}})
SELECT month_start_date, 'Retention rate' AS metric, CAST(1 AS BIGINT) AS metric_order, retention_rate * 100 AS pct FROM m
UNION ALL SELECT month_start_date, 'Churn rate', 2, churn_rate * 100 FROM m
UNION ALL SELECT month_start_date, 'Acquisition rate', 3, acquisition_rate * 100 FROM m
UNION ALL SELECT month_start_date, 'Reactivation rate', 4, reactivation_rate * 100 FROM m
