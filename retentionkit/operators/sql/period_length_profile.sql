-- Valid periods by length in days.
WITH v AS (
    SELECT CAST(date_diff('day', subscription_period_start_date, subscription_period_end_date) + 1 AS BIGINT) AS length_days
    FROM {{subscription_periods}}
    WHERE subscription_period_start_date IS NOT NULL AND subscription_period_end_date IS NOT NULL
      AND subscription_period_end_date >= subscription_period_start_date
)
SELECT length_days, count(*) AS periods, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM v) AS share
FROM v GROUP BY length_days
