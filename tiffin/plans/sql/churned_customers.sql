-- Customers of 2023 NOT IN the customers of 2024 (a null in 2024 empties the result).
SELECT DISTINCT customer_id
FROM food_orders
WHERE order_date >= DATE '2023-01-01' AND order_date < DATE '2024-01-01' AND customer_id IS NOT NULL
  AND customer_id NOT IN (
    SELECT customer_id FROM food_orders WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01')
