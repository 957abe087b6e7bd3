-- The most-ordered item in each city, ties kept.
WITH c AS (
  SELECT r.city, o.order_item, count(*) AS n
  FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
  GROUP BY r.city, o.order_item
)
SELECT city, order_item AS dish, n AS order_count
FROM (SELECT *, dense_rank() OVER (PARTITION BY city ORDER BY n DESC) AS r FROM c) WHERE r = 1
