-- Violations per declared key, required column, reference and text length.
WITH pk AS (
  SELECT 'restaurants' AS table_name, 'restaurant_id' AS column_name,
         coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations
  FROM (SELECT restaurant_id AS k, count(*) AS n FROM restaurants GROUP BY 1)
  UNION ALL SELECT 'customers', 'customer_id', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)
  FROM (SELECT customer_id AS k, count(*) AS n FROM customers GROUP BY 1)
  UNION ALL SELECT 'riders', 'rider_id', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)
  FROM (SELECT rider_id AS k, count(*) AS n FROM riders GROUP BY 1)
  UNION ALL SELECT 'food_orders', 'order_id', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)
  FROM (SELECT order_id AS k, count(*) AS n FROM food_orders GROUP BY 1)
  UNION ALL SELECT 'deliveries', 'delivery_id', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)
  FROM (SELECT delivery_id AS k, count(*) AS n FROM deliveries GROUP BY 1)
), nn AS (
  SELECT 'restaurants' AS table_name, 'restaurant_name' AS column_name, count(*) FILTER (WHERE restaurant_name IS NULL) AS violations FROM restaurants
  UNION ALL SELECT 'customers', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM customers
  UNION ALL SELECT 'riders', 'rider_name', count(*) FILTER (WHERE rider_name IS NULL) FROM riders
  UNION ALL SELECT 'food_orders', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM food_orders
  UNION ALL SELECT 'food_orders', 'order_time', count(*) FILTER (WHERE order_time IS NULL) FROM food_orders
  UNION ALL SELECT 'food_orders', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM food_orders
), fk AS (
  SELECT 'food_orders' AS table_name, 'customer_id' AS column_name, count(*) AS violations FROM food_orders o
  WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'food_orders', 'restaurant_id', count(*) FROM food_orders o
  WHERE o.restaurant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.restaurant_id = o.restaurant_id)
  UNION ALL SELECT 'deliveries', 'order_id', count(*) FROM deliveries d
  WHERE d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_orders o WHERE o.order_id = d.order_id)
  UNION ALL SELECT 'deliveries', 'rider_id', count(*) FROM deliveries d
  WHERE d.rider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM riders r WHERE r.rider_id = d.rider_id)
), len AS (
  SELECT 'restaurants' AS table_name, 'restaurant_name' AS column_name, count(*) FILTER (WHERE length(restaurant_name) > 100) AS violations FROM restaurants
  UNION ALL SELECT 'restaurants', 'city', count(*) FILTER (WHERE length(city) > 50) FROM restaurants
  UNION ALL SELECT 'restaurants', 'opening_hours', count(*) FILTER (WHERE length(opening_hours) > 50) FROM restaurants
  UNION ALL SELECT 'customers', 'customer_name', count(*) FILTER (WHERE length(customer_name) > 100) FROM customers
  UNION ALL SELECT 'riders', 'rider_name', count(*) FILTER (WHERE length(rider_name) > 100) FROM riders
  UNION ALL SELECT 'food_orders', 'order_item', count(*) FILTER (WHERE length(order_item) > 255) FROM food_orders
  UNION ALL SELECT 'food_orders', 'order_status', count(*) FILTER (WHERE length(order_status) > 20) FROM food_orders
  UNION ALL SELECT 'deliveries', 'delivery_status', count(*) FILTER (WHERE length(delivery_status) > 20) FROM deliveries
)
SELECT table_name, 'primary_key' AS rule, column_name, CAST(violations AS BIGINT) AS violations FROM pk
UNION ALL SELECT table_name, 'not_null', column_name, CAST(violations AS BIGINT) FROM nn
UNION ALL SELECT table_name, 'foreign_key', column_name, CAST(violations AS BIGINT) FROM fk
UNION ALL SELECT table_name, 'length', column_name, CAST(violations AS BIGINT) FROM len
