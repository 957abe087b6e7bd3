-- Child rows whose non-null reference matches no parent key.
SELECT 'food_orders.customer_id' AS reference, o.order_id AS child_key, o.customer_id AS missing_id
FROM food_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'food_orders.restaurant_id', o.order_id, o.restaurant_id
FROM food_orders o WHERE o.restaurant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.restaurant_id = o.restaurant_id)
UNION ALL
SELECT 'deliveries.order_id', d.delivery_id, d.order_id
FROM deliveries d WHERE d.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM food_orders o WHERE o.order_id = d.order_id)
UNION ALL
SELECT 'deliveries.rider_id', d.delivery_id, d.rider_id
FROM deliveries d WHERE d.rider_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM riders r WHERE r.rider_id = d.rider_id)
