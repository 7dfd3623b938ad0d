-- Subscriptions reaching each renewal number and their renewal rate.
WITH pairs AS (
    SELECT customer_id, subscription_id, count(*) AS k FROM {{subscription_periods}} GROUP BY ALL
),
n AS (SELECT CAST(i AS BIGINT) AS n FROM range(1, (SELECT max(k) + 1 FROM pairs)) t(i))
SELECT n AS subscription_period,
       (SELECT count(*) FROM pairs WHERE k >= n) AS subscriptions,
       (SELECT count(*) FROM pairs WHERE k >= n + 1) AS renewed,
       CAST((SELECT count(*) FROM pairs WHERE k >= n + 1) AS DOUBLE) / (SELECT count(*) FROM pairs WHERE k >= n)
           AS renewal_rate
FROM n
