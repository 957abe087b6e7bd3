-- Mean delivery minutes per rider over all deliveries, rounded half away from zero.
WITH g AS (
  SELECT d.rider_id, sum((((d.delivery_time - o.order_time) % 86400 + 86400) % 86400) // 60) AS m,
         count(d.delivery_time) AS k
  FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id GROUP BY d.rider_id
)
SELECT rider_id, CASE WHEN k = 0 THEN NULL ELSE
  CAST(CAST((m * 200 + k) // (2 * k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS average_delivery_time
FROM g
