-- Dimension rows and customers per country and status.
SELECT customer_country, customer_status, count(*) AS dim_rows, count(DISTINCT customer_id) AS customers
FROM {{dim_customer}} GROUP BY ALL
