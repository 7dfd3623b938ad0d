-- Retention metrics by month, quarter and year, for all customers and each segment, from sets of customers.
WITH spans AS (
    SELECT * FROM (VALUES ('month', INTERVAL 1 MONTH), ('quarter', INTERVAL 3 MONTH), ('year', INTERVAL 12 MONTH)) AS s(grain, span)
),
kinds AS (
    SELECT * FROM (VALUES ('all', false, false), ('country', true, false), ('category', false, true), ('both', true, true)) AS k(segment_type, by_country, by_category)
),
customers_of_period AS (
    SELECT grain, span, CAST(date_trunc(grain, month_start_date) AS DATE) AS period_start, segment_type,
           CASE WHEN by_country THEN customer_country END AS country,
           CASE WHEN by_category THEN taxonomy_business_category_group END AS category,
           customer_id, coalesce(bool_or(is_active), false) AS active, coalesce(bool_or(is_acquisition), false) AS acquired
    FROM {{monthly_activity}}, spans, kinds
    GROUP BY ALL
),
counts AS (
    SELECT now.grain, now.period_start, now.segment_type, now.country, now.category,
           count(*) FILTER (WHERE now.active) AS active_customers,
           count(*) FILTER (WHERE now.acquired) AS new_customers,
           count(*) FILTER (WHERE now.active AND NOT before.active) AS reactivated_customers,
           count(*) FILTER (WHERE NOT now.active AND before.active) AS churned_customers
    FROM customers_of_period AS now
    LEFT JOIN customers_of_period AS before
        ON before.grain = now.grain AND before.segment_type = now.segment_type
        AND before.period_start = now.period_start - now.span
        AND before.customer_id IS NOT DISTINCT FROM now.customer_id
        AND before.country IS NOT DISTINCT FROM now.country
        AND before.category IS NOT DISTINCT FROM now.category
    GROUP BY ALL
),
lagged AS (
    SELECT *, lag(active_customers) OVER (PARTITION BY grain, segment_type, country, category ORDER BY period_start) AS prior FROM counts
)
SELECT grain, period_start, segment_type, country, category,
       active_customers, new_customers, reactivated_customers, churned_customers,
       CAST(active_customers - new_customers - reactivated_customers AS DOUBLE) / nullif(prior, 0) AS retention_rate,
       CAST(churned_customers AS DOUBLE) / nullif(prior, 0) AS churn_rate,
       CAST(new_customers AS DOUBLE) / nullif(active_customers, 0) AS acquisition_rate,
       CAST(reactivated_customers AS DOUBLE) / nullif(active_customers, 0) AS reactivation_rate
FROM lagged
