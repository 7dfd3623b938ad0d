-- Yearly cohort curves with labels carrying the cohort size.
WITH curves AS (SELECT * FROM {{cohort_retention}}),
sized AS (
    SELECT *, max(CASE WHEN months_since_acquisition = 0 THEN eligible_customers END)
                  OVER (PARTITION BY cohort_group) AS cohort_size
    FROM curves
)
SELECT cohort_group,
       strftime(cohort_group, '%Y') || ' (n=' || format('{:,}', cohort_size) || ')' AS cohort_label,
       cohort_size, months_since_acquisition, retention_pct
FROM sized
