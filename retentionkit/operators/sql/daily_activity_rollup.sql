-- Cohort curves by day and week since the first start, from every covered day.
WITH f AS (
    SELECT customer_id, min(from_date) AS first FROM activity GROUP BY customer_id HAVING min(from_date) IS NOT NULL
),
c AS (
    SELECT customer_id, 'day' AS grain, first AS zero, 1 AS width, first FROM f
    UNION ALL
    SELECT customer_id, 'week', CAST(first - CAST(isodow(first) - 1 AS INTEGER) AS DATE), 7, first FROM f
),
e AS (
    SELECT grain, CAST(date_trunc('month', first) AS DATE) AS cohort_month,
           unnest(range(0, date_diff('day', zero, DATE '2024-07-24') // width + 1)) AS step
    FROM c WHERE zero <= DATE '2024-07-24'
),
d AS (
    SELECT DISTINCT customer_id, CAST(unnest(generate_series(from_date, to_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM activity WHERE to_date >= from_date
),
a AS (
    SELECT DISTINCT c.customer_id, grain, CAST(date_trunc('month', first) AS DATE) AS cohort_month,
           date_diff('day', zero, day) // width AS step
    FROM c JOIN d ON d.customer_id IS NOT DISTINCT FROM c.customer_id
    WHERE zero + CAST(date_diff('day', zero, day) // width * width AS INTEGER) <= DATE '2024-07-24'
),
n AS (SELECT grain, cohort_month, step, count(*) AS active FROM a GROUP BY ALL),
m AS (SELECT grain, cohort_month, step, count(*) AS eligible FROM e GROUP BY ALL)
SELECT grain, cohort_month, step AS steps_since_acquisition, coalesce(active, 0) AS active_customers,
       eligible AS eligible_customers, CAST(coalesce(active, 0) AS DOUBLE) / eligible * 100 AS retention_pct
FROM m LEFT JOIN n USING (grain, cohort_month, step)
