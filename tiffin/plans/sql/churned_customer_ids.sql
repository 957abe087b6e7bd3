-- Customers with orders in 2023 and none in 2024, with their last 2023 order date and 2023 order count.
SELECT customer_id, max(order_date) AS last_order_date, count(*) AS previous_orders
FROM food_orders
WHERE order_date >= DATE '2023-01-01' AND order_date < DATE '2024-01-01' AND customer_id IS NOT NULL
  AND customer_id NOT IN (
    SELECT customer_id FROM food_orders
    WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01' AND customer_id IS NOT NULL)
GROUP BY customer_id
