-- The mart before attributes, from one row per customer: its set of covered days, counted by month (none for a NULL id).
SELECT
    customer_id,
    month AS month_start_date,
    first AS first_active_date,
    CAST(date_trunc('month', first) AS DATE) AS cohort_month,
    CAST((year(month) - year(first)) * 12 + month(month) - month(first) AS BIGINT) AS months_since_acquisition,
    held AS active_days,
    CAST(day(last_day(month)) AS BIGINT) - held AS non_active_days,
    held > 0 AS is_active,
    month <= first AS is_acquisition,
    held > 0 AND month > first AND before = 0 AS is_reactivation,
    held = 0 AND before > 0 AS is_churn
FROM (
    SELECT *,
           CAST(coalesce(by_month[month], 0) AS BIGINT) AS held,
           CASE WHEN month > greatest(first, DATE '2015-01-01')
                THEN coalesce(by_month[CAST(month - INTERVAL 1 MONTH AS DATE)], 0) END AS before
    FROM (
        SELECT customer_id, first,
               list_aggregate(list_transform(days, lambda d: CAST(date_trunc('month', d) AS DATE)), 'histogram') AS by_month,
               CAST(unnest(generate_series(
                   date_trunc('month', greatest(first, DATE '2015-01-01')), DATE '2024-07-01', INTERVAL 1 MONTH)) AS DATE) AS month
        FROM (
            SELECT customer_id,
                   min(from_date) AS first,
                   coalesce(list_distinct(flatten(list(CASE WHEN to_date >= from_date AND customer_id IS NOT NULL
                       THEN range(from_date, to_date + 1, INTERVAL 1 DAY) END))), []) AS days
            FROM activity
            GROUP BY customer_id
        )
        WHERE first < DATE '2024-08-01'
    )
)
