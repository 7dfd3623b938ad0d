-- Days between each valid period of a subscription and the latest end before it.
WITH v AS (
    SELECT customer_id, subscription_id, subscription_period_start_date AS s, subscription_period_end_date AS e
    FROM {{subscription_periods}}
    WHERE subscription_period_start_date IS NOT NULL AND subscription_period_end_date IS NOT NULL
      AND subscription_period_end_date >= subscription_period_start_date
),
g AS (
    SELECT date_diff('day', max(e) OVER (PARTITION BY customer_id, subscription_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s) - 1 AS gap_days
    FROM v
)
SELECT CAST(gap_days AS BIGINT) AS gap_days, count(*) AS renewals,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM g WHERE gap_days IS NOT NULL) AS share
FROM g WHERE gap_days IS NOT NULL GROUP BY gap_days
