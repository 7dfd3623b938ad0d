-- Period fact: same-start rows collapsed to the latest end, numbered per subscription.
SELECT
    customer_id,
    subscription_id,
    from_date AS subscription_period_start_date,
    max(to_date) AS subscription_period_end_date,
    min(from_date) OVER (PARTITION BY customer_id, subscription_id) AS subscription_start_date,
    CAST(row_number() OVER (PARTITION BY customer_id, subscription_id ORDER BY from_date NULLS FIRST) AS BIGINT)
        AS subscription_period
FROM activity
GROUP BY customer_id, subscription_id, from_date
