-- Monthly trend where an active month needs at least seven active days.
WITH core AS (SELECT * FROM {{monthly_activity_core}}),
q AS (
    SELECT customer_id, month_start_date, active_days >= 7 AS qualifying,
           (SELECT count(*) FROM core e
             WHERE e.customer_id IS NOT DISTINCT FROM c.customer_id
               AND e.month_start_date < c.month_start_date AND e.active_days >= 7) AS earlier,
           (SELECT count(*) FROM core p
             WHERE p.customer_id IS NOT DISTINCT FROM c.customer_id
               AND p.month_start_date = c.month_start_date - INTERVAL 1 MONTH AND p.active_days >= 7) AS previous
    FROM core c
),
flags AS (
    SELECT customer_id, month_start_date, qualifying,
           qualifying AND earlier = 0 AS is_new,
           qualifying AND earlier > 0 AND previous = 0 AS is_back,
           NOT qualifying AND previous > 0 AS is_lost
    FROM q
),
rows_ AS (
    SELECT f.* FROM {{monthly_activity}} m
    JOIN flags f ON f.customer_id IS NOT DISTINCT FROM m.customer_id AND f.month_start_date = m.month_start_date
),
counts AS (
    SELECT month_start_date,
           count(*) FILTER (WHERE qualifying) AS active_customers,
           count(*) FILTER (WHERE is_new) AS new_customers,
           count(*) FILTER (WHERE is_back) AS reactivated_customers,
           count(*) FILTER (WHERE is_lost) AS churned_customers
    FROM rows_ GROUP BY month_start_date
),
lagged AS (SELECT *, lag(active_customers) OVER (ORDER BY month_start_date) AS prior FROM counts)
SELECT month_start_date, active_customers, new_customers, reactivated_customers, churned_customers,
       CAST(active_customers - new_customers - reactivated_customers AS DOUBLE) / nullif(prior, 0) AS retention_rate,
       CAST(churned_customers AS DOUBLE) / nullif(prior, 0) AS churn_rate,
       CAST(new_customers AS DOUBLE) / nullif(active_customers, 0) AS acquisition_rate,
       CAST(reactivated_customers AS DOUBLE) / nullif(active_customers, 0) AS reactivation_rate
FROM lagged
