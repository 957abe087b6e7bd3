-- Dishes taking at least one percent of their city's orders, with exact counts and the city's order total.
WITH o AS (
  SELECT r.city, f.order_item FROM food_orders f JOIN restaurants r ON f.restaurant_id = r.restaurant_id
), n AS (
  SELECT city, count(*) AS city_orders FROM o GROUP BY city
), c AS (
  SELECT city, order_item, count(*) AS order_count FROM o WHERE order_item IS NOT NULL GROUP BY city, order_item
)
SELECT c.city, c.order_item AS dish, c.order_count, n.city_orders
FROM c JOIN n ON c.city IS NOT DISTINCT FROM n.city
WHERE c.order_count * 100 >= n.city_orders
