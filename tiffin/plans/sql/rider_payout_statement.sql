-- Per rider and order month: delivered rows, their order value, 8 percent earnings and star counts.
WITH t AS (
  SELECT d.rider_id, o.order_date, o.total_amount,
         (((d.delivery_time - o.order_time) % 86400 + 86400) % 86400) // 60 AS m
  FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id
  WHERE d.delivery_status = 'Delivered' AND d.rider_id IS NOT NULL
)
SELECT rider_id, CAST(year(order_date) AS INTEGER) AS yr, CAST(month(order_date) AS INTEGER) AS mon,
       count(*) AS delivered, CAST(sum(total_amount) AS DECIMAL(20,2)) AS order_value,
       CAST(CAST(sum(total_amount) AS DECIMAL(20,2)) * CAST(0.08 AS DECIMAL(3,2)) AS DECIMAL(24,4)) AS earnings,
       count(*) FILTER (WHERE m < 15) AS five_star, count(*) FILTER (WHERE m BETWEEN 15 AND 20) AS four_star,
       count(*) FILTER (WHERE m IS NULL OR m > 20) AS three_star
FROM t GROUP BY 1, 2, 3
