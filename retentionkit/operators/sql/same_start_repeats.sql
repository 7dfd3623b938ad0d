-- Rows merged by the same-start collapse, by start month.
WITH g AS (
    SELECT customer_id, subscription_id, from_date,
           count(*) AS n_rows,
           count(DISTINCT to_date) AS ends,
           count(DISTINCT to_date) + max(CASE WHEN to_date IS NULL THEN 1 ELSE 0 END) AS distinct_rows
    FROM activity
    GROUP BY ALL
)
SELECT CAST(date_trunc('month', from_date) AS DATE) AS start_month,
       CAST(sum(n_rows) AS BIGINT) AS activity_rows,
       count(*) AS periods,
       count(*) FILTER (WHERE n_rows >= 2) AS repeated_periods,
       CAST(sum(n_rows) - sum(distinct_rows) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE ends >= 2) AS differing_end_periods
FROM g
GROUP BY ALL
