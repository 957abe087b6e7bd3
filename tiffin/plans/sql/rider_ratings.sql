-- Deliveries per rider and star band (under 15 minutes 5 stars, 15 to 20 4 stars, else 3).
WITH t AS (
  SELECT d.rider_id, (((d.delivery_time - o.order_time) % 86400 + 86400) % 86400) // 60 AS m
  FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id
)
SELECT rider_id,
  CASE WHEN m < 15 THEN '5 star' WHEN m BETWEEN 15 AND 20 THEN '4 star' ELSE '3 star' END AS rider_rating,
  count(*) AS rating_count
FROM t GROUP BY 1, 2 ORDER BY rider_id
