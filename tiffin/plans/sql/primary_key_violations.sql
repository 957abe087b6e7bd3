-- deliveries.order_id values held by several rows, and the null value if present.
SELECT order_id AS key_value, count(*) AS row_count FROM deliveries
GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
