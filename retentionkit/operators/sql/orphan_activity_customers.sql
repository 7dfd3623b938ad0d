-- Activity customers missing from customers, with their volume.
SELECT customer_id, count(*) AS activity_rows, count(DISTINCT subscription_id) AS subscriptions,
       min(from_date) AS first_from_date, max(to_date) AS last_to_date
FROM activity a
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
GROUP BY customer_id
