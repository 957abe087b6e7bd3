-- Orders per two-hour slot of the day, busiest first.
SELECT CAST(floor(order_time // 3600 / 2) * 2 AS INTEGER) AS start_time,
       CAST(floor(order_time // 3600 / 2) * 2 + 2 AS INTEGER) AS end_time,
       count(*) AS total_order
FROM food_orders GROUP BY 1, 2 ORDER BY total_order DESC
