-- Per city and order month: delivered rows with a time, mean minutes and the share taking over 30 minutes.
WITH t AS (
  SELECT r.city, CAST(year(o.order_date) AS INTEGER) AS yr, CAST(month(o.order_date) AS INTEGER) AS mon,
         (((d.delivery_time - o.order_time) % 86400 + 86400) % 86400) // 60 AS m
  FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id
  JOIN restaurants r ON o.restaurant_id = r.restaurant_id
  WHERE d.delivery_status = 'Delivered' AND d.delivery_time IS NOT NULL
), g AS (
  SELECT city, yr, mon, count(*) AS n, sum(m) AS sm, count(*) FILTER (WHERE m > 30) AS late FROM t GROUP BY 1, 2, 3
)
SELECT city, yr, mon, n AS delivered_rows,
       CAST(CAST((sm * 200 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_minutes,
       late AS late_rows,
       CAST(CAST((late * 20000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))::VARCHAR || '%' AS late_share
FROM g
