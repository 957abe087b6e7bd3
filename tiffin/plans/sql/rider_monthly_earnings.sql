-- Order value per rider and order month, and 8 percent of it.
SELECT d.rider_id, CAST(month(o.order_date) AS INTEGER) AS mon, CAST(year(o.order_date) AS INTEGER) AS yr,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS tot,
       CAST(CAST(sum(o.total_amount) AS DECIMAL(20,2)) * CAST(0.08 AS DECIMAL(3,2)) AS DECIMAL(24,4)) AS rider_earning
FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id
GROUP BY d.rider_id, 2, 3
