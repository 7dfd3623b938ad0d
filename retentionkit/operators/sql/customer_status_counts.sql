-- Dimension rows and customers per status.
SELECT customer_status, count(*) AS dim_rows, count(DISTINCT customer_id) AS customers
FROM {{dim_customer}} GROUP BY customer_status
