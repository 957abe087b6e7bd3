-- Dishes of customers named 'Veyla Maranqui' since 2023-09-02, dense rank of the count <= 5.
WITH counts AS (
  SELECT o.customer_id, c.customer_name, o.order_item, count(*) AS total_orders
  FROM food_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_name = 'Veyla Maranqui' AND o.order_date >= DATE '2023-09-02'
  GROUP BY o.customer_id, c.customer_name, o.order_item
)
SELECT customer_id, customer_name, order_item, total_orders
FROM (SELECT *, dense_rank() OVER (ORDER BY total_orders DESC) AS r FROM counts)
WHERE r <= 5
