-- Per subscription: periods, first start, last end, covered days, breaks.
WITH fct AS (SELECT * FROM {{subscription_periods}}),
d AS (SELECT DISTINCT customer_id, subscription_id, date_day FROM {{period_day_rows}}),
k AS (
    SELECT customer_id, subscription_id, date_day,
           date_day - CAST(row_number() OVER (PARTITION BY customer_id, subscription_id ORDER BY date_day) AS INTEGER)
               AS island
    FROM d
),
cov AS (
    SELECT customer_id, subscription_id, count(*) AS covered_days, count(DISTINCT island) AS runs
    FROM k GROUP BY ALL
),
s AS (
    SELECT customer_id, subscription_id, count(*) AS periods,
           min(subscription_period_start_date) AS subscription_start_date,
           max(subscription_period_end_date) AS last_end_date
    FROM fct GROUP BY ALL
)
SELECT s.customer_id, s.subscription_id, s.periods, s.subscription_start_date, s.last_end_date,
       coalesce(cov.covered_days, 0) AS covered_days,
       CAST(greatest(coalesce(cov.runs, 0) - 1, 0) AS BIGINT) AS breaks
FROM s LEFT JOIN cov ON cov.customer_id IS NOT DISTINCT FROM s.customer_id
                    AND cov.subscription_id IS NOT DISTINCT FROM s.subscription_id
