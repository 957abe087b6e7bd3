-- Orders, revenue, distinct customers and orders without deliveries per city and day.
SELECT r.city, o.order_date, count(*) AS orders, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT o.customer_id) AS customers,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.order_id = o.order_id)) AS undelivered
FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
GROUP BY r.city, o.order_date
