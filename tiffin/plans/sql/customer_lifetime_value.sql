-- All-time spend per customer name.
SELECT c.customer_name, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS clv
FROM food_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_name
