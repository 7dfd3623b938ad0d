-- Acquisition rows of customers missing from customers.
SELECT customer_id, taxonomy_business_category_group
FROM acq_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
