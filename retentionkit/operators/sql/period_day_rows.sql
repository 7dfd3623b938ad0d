-- Every valid period of the fact expanded to single days (no calendar cut).
SELECT customer_id, subscription_id, s AS subscription_period_start_date, CAST(d AS DATE) AS date_day
FROM (
    SELECT customer_id, subscription_id, subscription_period_start_date AS s,
           unnest(generate_series(subscription_period_start_date, subscription_period_end_date, INTERVAL 1 DAY)) AS d
    FROM {{subscription_periods}}
    WHERE subscription_period_start_date IS NOT NULL AND subscription_period_end_date IS NOT NULL
      AND subscription_period_end_date >= subscription_period_start_date
)
