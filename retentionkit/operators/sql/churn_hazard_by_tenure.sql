-- Of customers active at tenure t-1, the share churning at t.
WITH core AS (SELECT * FROM {{monthly_activity_core}}),
risk AS (
    SELECT c.months_since_acquisition, c.is_churn
    FROM core c
    JOIN core p ON p.customer_id IS NOT DISTINCT FROM c.customer_id
               AND p.month_start_date = c.month_start_date - INTERVAL 1 MONTH
    WHERE c.months_since_acquisition >= 1 AND p.is_active
)
SELECT months_since_acquisition, count(*) AS at_risk, count(*) FILTER (WHERE is_churn) AS churned,
       CAST(count(*) FILTER (WHERE is_churn) AS DOUBLE) / count(*) AS churn_rate
FROM risk
GROUP BY months_since_acquisition
