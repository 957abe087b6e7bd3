-- Percentage of order rows without a delivery, 2024 and 2023, per restaurant with orders in both years.
WITH j AS (
  SELECT o.restaurant_id, year(o.order_date) AS yr, d.delivery_id
  FROM food_orders o LEFT JOIN deliveries d ON o.order_id = d.order_id
  WHERE o.restaurant_id IS NOT NULL AND o.order_date >= DATE '2023-01-01' AND o.order_date < DATE '2025-01-01'
), g AS (
  SELECT restaurant_id,
         count(*) FILTER (WHERE yr = 2024) AS d_cur, count(*) FILTER (WHERE yr = 2024 AND delivery_id IS NULL) AS n_cur,
         count(*) FILTER (WHERE yr = 2023) AS d_prev, count(*) FILTER (WHERE yr = 2023 AND delivery_id IS NULL) AS n_prev
  FROM j GROUP BY restaurant_id
)
SELECT restaurant_id,
  CAST(CAST((n_cur * 20000 + d_cur) // (2 * d_cur) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))::VARCHAR || '%'
    AS current_yr_not_delivered,
  CAST(CAST((n_prev * 20000 + d_prev) // (2 * d_prev) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))::VARCHAR || '%'
    AS last_yr_not_delivered
FROM g WHERE d_cur > 0 AND d_prev > 0
