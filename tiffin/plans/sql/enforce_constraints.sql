-- Rows that break a declared length or refer to no accepted row, with their first failing column.
WITH r AS (
  SELECT *, CASE WHEN length(restaurant_name) > 100 THEN 'restaurant_name' WHEN length(city) > 50 THEN 'city'
                 WHEN length(opening_hours) > 50 THEN 'opening_hours' END AS bad FROM restaurants
), c AS (
  SELECT *, CASE WHEN length(customer_name) > 100 THEN 'customer_name' END AS bad FROM customers
), i AS (
  SELECT *, CASE WHEN length(rider_name) > 100 THEN 'rider_name' END AS bad FROM riders
), o AS (
  SELECT *, CASE WHEN customer_id IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM c WHERE c.customer_id = food_orders.customer_id AND c.bad IS NULL) THEN 'customer_id'
                 WHEN restaurant_id IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM r WHERE r.restaurant_id = food_orders.restaurant_id AND r.bad IS NULL) THEN 'restaurant_id'
                 WHEN length(order_item) > 255 THEN 'order_item'
                 WHEN length(order_status) > 20 THEN 'order_status' END AS bad FROM food_orders
), d AS (
  SELECT *, CASE WHEN order_id IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM o WHERE o.order_id = deliveries.order_id AND o.bad IS NULL) THEN 'order_id'
                 WHEN length(delivery_status) > 20 THEN 'delivery_status'
                 WHEN rider_id IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM i WHERE i.rider_id = deliveries.rider_id AND i.bad IS NULL) THEN 'rider_id' END AS bad FROM deliveries
)
SELECT table_name, row_key, bad AS column_name, CASE WHEN bad LIKE '%\_id' ESCAPE '\' THEN 'reference' ELSE 'length' END AS reason
FROM (SELECT 'restaurants' AS table_name, restaurant_id AS row_key, bad FROM r
      UNION ALL SELECT 'customers', customer_id, bad FROM c
      UNION ALL SELECT 'riders', rider_id, bad FROM i
      UNION ALL SELECT 'food_orders', order_id, bad FROM o
      UNION ALL SELECT 'deliveries', delivery_id, bad FROM d)
WHERE bad IS NOT NULL
