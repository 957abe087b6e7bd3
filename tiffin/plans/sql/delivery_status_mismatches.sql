-- Orders whose trimmed, case-blind status contradicts their delivered rows.
WITH d AS (
  SELECT order_id, count(*) AS delivered_rows FROM deliveries
  WHERE lower(trim(delivery_status)) = 'delivered' AND order_id IS NOT NULL GROUP BY order_id
), r AS (
  SELECT o.order_id, o.order_status, coalesce(d.delivered_rows, 0) AS delivered_rows,
    CASE WHEN lower(trim(o.order_status)) = 'completed' AND coalesce(d.delivered_rows, 0) = 0 THEN 'completed_not_delivered'
         WHEN lower(trim(o.order_status)) = 'cancelled' AND coalesce(d.delivered_rows, 0) > 0 THEN 'cancelled_but_delivered'
    END AS issue
  FROM food_orders o LEFT JOIN d ON o.order_id = d.order_id
)
SELECT * FROM r WHERE issue IS NOT NULL
