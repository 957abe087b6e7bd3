-- Orders whose id is NOT IN the deliveries' order ids, per restaurant name.
SELECT r.restaurant_name, count(*) AS order_count
FROM food_orders o LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE o.order_id NOT IN (SELECT order_id FROM deliveries)
GROUP BY r.restaurant_name
