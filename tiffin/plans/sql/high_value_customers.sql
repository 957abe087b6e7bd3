-- Spend per customer name of at least 100000.
SELECT c.customer_name, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_order_value
FROM food_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_name
HAVING sum(o.total_amount) >= 100000
ORDER BY total_order_value DESC
