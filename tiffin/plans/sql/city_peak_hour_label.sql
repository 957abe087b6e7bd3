-- The greatest '<h> hrs' label per city, compared as text.
SELECT r.city, max(CAST(o.order_time // 3600 AS VARCHAR) || ' hrs') AS peak_order_timing
FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
GROUP BY r.city
