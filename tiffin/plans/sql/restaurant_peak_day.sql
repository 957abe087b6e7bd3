-- Busiest weekday per restaurant name, ties kept.
WITH c AS (
  SELECT r.restaurant_name, dayname(o.order_date) AS day_name, count(*) AS order_count
  FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id GROUP BY 1, 2
)
SELECT restaurant_name, day_name, order_count
FROM (SELECT *, rank() OVER (PARTITION BY restaurant_name ORDER BY order_count DESC) AS r FROM c) WHERE r = 1
