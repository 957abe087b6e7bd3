-- The hour label with the most orders per city, ties kept.
WITH c AS (
  SELECT r.city, CAST(o.order_time // 3600 AS VARCHAR) || ' hrs' AS peak_order_timing, count(*) AS order_count
  FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id GROUP BY 1, 2
)
SELECT city, peak_order_timing, order_count
FROM (SELECT *, dense_rank() OVER (PARTITION BY city ORDER BY order_count DESC) AS r FROM c) WHERE r = 1
