-- Staged acquisition orders: the raw rows, typed, unchanged.
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(taxonomy_business_category_group AS VARCHAR) AS taxonomy_business_category_group
FROM acq_orders
