-- Each customer dimension row with its customer's subscriptions, cover on the as-of date and months by kind.
WITH subs AS (
    SELECT customer_id, count(DISTINCT subscription_id) AS subscriptions,
           count(DISTINCT subscription_id) FILTER (
               WHERE DATE '2024-07-24' BETWEEN subscription_period_start_date AND subscription_period_end_date
           ) AS active_subscriptions
    FROM {{subscription_periods}} GROUP BY customer_id
),
cover AS (SELECT customer_id, spell_end FROM {{active_spells}} WHERE DATE '2024-07-24' BETWEEN spell_start AND spell_end),
months AS (
    SELECT customer_id, count(DISTINCT month_start_date) FILTER (WHERE is_active) AS active_months,
           count(DISTINCT month_start_date) FILTER (WHERE is_churn) AS churns,
           count(DISTINCT month_start_date) FILTER (WHERE is_reactivation) AS reactivations,
           max(month_start_date) FILTER (WHERE is_active) AS last_active_month
    FROM {{monthly_activity}} GROUP BY customer_id
)
SELECT d.*, coalesce(subscriptions, 0), coalesce(active_subscriptions, 0), spell_end,
       coalesce(active_months, 0), coalesce(churns, 0), coalesce(reactivations, 0), last_active_month
FROM {{dim_customer}} AS d
LEFT JOIN subs ON subs.customer_id = d.customer_id
LEFT JOIN cover ON cover.customer_id = d.customer_id
LEFT JOIN months ON months.customer_id = d.customer_id
