-- Orders without any delivery row per restaurant name and city, most first.
SELECT r.restaurant_name, r.city, count(*) AS not_delivered_order
FROM food_orders o
LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.order_id = o.order_id)
GROUP BY r.restaurant_name, r.city
ORDER BY not_delivered_order DESC
