-- Renewals by period number and category; subscriptions still running are left out of the rates.
WITH s AS (
    SELECT customer_id, subscription_id, count(*) AS k,
           coalesce(max(subscription_period_end_date) >= DATE '2024-07-24', FALSE) AS running
    FROM {{subscription_periods}} GROUP BY customer_id, subscription_id
),
c AS (
    SELECT d.taxonomy_business_category_group AS category, s.k, s.running
    FROM s LEFT JOIN (SELECT DISTINCT customer_id, taxonomy_business_category_group FROM {{dim_customer}}) d
        ON d.customer_id = s.customer_id
),
n AS (
    SELECT category, unnest(range(1, max(k) + 1)) AS n FROM c GROUP BY category
),
r AS (
    SELECT n.category, n.n, count(*) FILTER (WHERE k >= n) AS subscriptions, count(*) FILTER (WHERE k > n) AS renewed,
           count(*) FILTER (WHERE k = n AND running) AS running, count(*) FILTER (WHERE k = n AND NOT running) AS lost
    FROM n JOIN c ON c.category IS NOT DISTINCT FROM n.category GROUP BY n.category, n.n
),
q AS (SELECT *, CAST(renewed AS DOUBLE) / nullif(renewed + lost, 0) AS rate FROM r)
SELECT category, n, subscriptions, renewed, running, lost, rate,
       CASE WHEN rate IS NOT NULL THEN (SELECT product(p.rate) FROM q p WHERE p.category IS NOT DISTINCT FROM q.category AND p.n <= q.n) END
FROM q
