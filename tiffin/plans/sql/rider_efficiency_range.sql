-- Lowest and highest rounded rider mean minutes over delivered rows.
WITH g AS (
  SELECT d.rider_id, sum((((d.delivery_time - o.order_time) % 86400 + 86400) % 86400) // 60) AS m,
         count(d.delivery_time) AS k
  FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id
  WHERE d.delivery_status = 'Delivered' GROUP BY d.rider_id
), a AS (
  SELECT CASE WHEN k = 0 THEN NULL ELSE
    CAST(CAST((m * 200 + k) // (2 * k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS v FROM g
)
SELECT min(v) AS min_avg_delivery_time, max(v) AS max_avg_delivery_time FROM a
