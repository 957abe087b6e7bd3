-- Nulls in every declared required column.
SELECT 'restaurants' AS table_name, 'restaurant_id' AS column_name, count(*) FILTER (WHERE restaurant_id IS NULL) AS violations FROM restaurants
UNION ALL SELECT 'restaurants', 'restaurant_name', count(*) FILTER (WHERE restaurant_name IS NULL) FROM restaurants
UNION ALL SELECT 'customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
UNION ALL SELECT 'customers', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM customers
UNION ALL SELECT 'riders', 'rider_id', count(*) FILTER (WHERE rider_id IS NULL) FROM riders
UNION ALL SELECT 'riders', 'rider_name', count(*) FILTER (WHERE rider_name IS NULL) FROM riders
UNION ALL SELECT 'food_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM food_orders
UNION ALL SELECT 'food_orders', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM food_orders
UNION ALL SELECT 'food_orders', 'order_time', count(*) FILTER (WHERE order_time IS NULL) FROM food_orders
UNION ALL SELECT 'food_orders', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM food_orders
UNION ALL SELECT 'deliveries', 'delivery_id', count(*) FILTER (WHERE delivery_id IS NULL) FROM deliveries
