-- Activity rows occurring more than once.
SELECT customer_id, subscription_id, from_date, to_date, count(*) AS n_records
FROM activity GROUP BY ALL HAVING count(*) > 1
