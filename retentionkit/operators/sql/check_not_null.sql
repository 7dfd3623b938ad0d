-- Activity rows with a NULL subscription id.
SELECT customer_id, subscription_id, from_date, to_date FROM activity WHERE subscription_id IS NULL
