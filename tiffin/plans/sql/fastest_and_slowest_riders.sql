-- Riders at the lowest and highest rounded mean minutes over delivered rows, ties kept.
WITH g AS (
  SELECT d.rider_id, sum((((d.delivery_time - o.order_time) % 86400 + 86400) % 86400) // 60) AS m,
         count(d.delivery_time) AS k
  FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id
  WHERE d.delivery_status = 'Delivered' GROUP BY d.rider_id
), a AS (
  SELECT rider_id, CASE WHEN k = 0 THEN NULL ELSE
    CAST(CAST((m * 200 + k) // (2 * k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_delivery_time FROM g
)
SELECT rider_id, avg_delivery_time, 'fastest' AS extreme FROM a WHERE avg_delivery_time = (SELECT min(avg_delivery_time) FROM a)
UNION ALL
SELECT rider_id, avg_delivery_time, 'slowest' AS extreme FROM a WHERE avg_delivery_time = (SELECT max(avg_delivery_time) FROM a)
