-- One row per rider: deliveries, delivered, mean minutes, star counts and earnings at 8 percent.
WITH t AS (
  SELECT d.rider_id, d.delivery_status, o.total_amount,
         (((d.delivery_time - o.order_time) % 86400 + 86400) % 86400) // 60 AS m
  FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id
), g AS (
  SELECT rider_id, count(*) AS deliveries, count(*) FILTER (WHERE delivery_status = 'Delivered') AS delivered,
         sum(m) AS sm, count(m) AS k,
         count(*) FILTER (WHERE m < 15) AS five_star,
         count(*) FILTER (WHERE m BETWEEN 15 AND 20) AS four_star,
         count(*) FILTER (WHERE m IS NULL OR m > 20) AS three_star,
         sum(total_amount) AS amount
  FROM t GROUP BY rider_id
)
SELECT r.rider_id, r.rider_name, coalesce(g.deliveries, 0) AS deliveries, coalesce(g.delivered, 0) AS delivered,
       CASE WHEN coalesce(g.k, 0) = 0 THEN NULL ELSE
         CAST(CAST((g.sm * 200 + g.k) // (2 * g.k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_minutes,
       coalesce(g.five_star, 0) AS five_star, coalesce(g.four_star, 0) AS four_star,
       coalesce(g.three_star, 0) AS three_star,
       CAST(coalesce(CAST(g.amount AS DECIMAL(20,2)) * CAST(0.08 AS DECIMAL(3,2)), 0) AS DECIMAL(24,4)) AS earnings
FROM riders r LEFT JOIN g ON r.rider_id = g.rider_id
