-- One row per restaurant: orders, revenue, undelivered orders, delivered rows, mean delivery minutes.
WITH o AS (
  SELECT restaurant_id, count(*) AS orders, sum(total_amount) AS revenue,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.order_id = f.order_id)) AS undelivered
  FROM food_orders f GROUP BY restaurant_id
), t AS (
  SELECT f.restaurant_id,
         count(*) FILTER (WHERE d.delivery_status = 'Delivered') AS delivered_rows,
         sum((((d.delivery_time - f.order_time) % 86400 + 86400) % 86400) // 60) AS m,
         count(d.delivery_time) AS k
  FROM deliveries d JOIN food_orders f ON d.order_id = f.order_id GROUP BY f.restaurant_id
)
SELECT r.restaurant_id, r.restaurant_name, r.city, coalesce(o.orders, 0) AS orders,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(20,2)) AS revenue, coalesce(o.undelivered, 0) AS undelivered,
       coalesce(t.delivered_rows, 0) AS delivered_rows,
       CASE WHEN coalesce(t.k, 0) = 0 THEN NULL ELSE
         CAST(CAST((t.m * 200 + t.k) // (2 * t.k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_minutes
FROM restaurants r
LEFT JOIN o ON r.restaurant_id = o.restaurant_id
LEFT JOIN t ON r.restaurant_id = t.restaurant_id
