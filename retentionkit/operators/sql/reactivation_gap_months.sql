-- Reactivations by the number of dormant months right before them.
WITH core AS (SELECT * FROM {{monthly_activity_core}}),
events AS (
    SELECT r.customer_id,
           (SELECT count(*) FROM core z
             WHERE z.customer_id IS NOT DISTINCT FROM r.customer_id
               AND z.month_start_date < r.month_start_date
               AND z.month_start_date > coalesce(
                   (SELECT max(a.month_start_date) FROM core a
                     WHERE a.customer_id IS NOT DISTINCT FROM r.customer_id
                       AND a.month_start_date < r.month_start_date AND a.active_days > 0),
                   DATE '1900-01-01')) AS gap_months
    FROM core r
    WHERE r.is_reactivation
)
SELECT gap_months, count(*) AS reactivations,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers
FROM events
GROUP BY gap_months
