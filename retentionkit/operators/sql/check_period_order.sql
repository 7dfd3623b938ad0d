-- Activity rows ending before they start.
SELECT customer_id, subscription_id, from_date, to_date FROM activity WHERE to_date < from_date
