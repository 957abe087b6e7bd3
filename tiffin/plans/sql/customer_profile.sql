-- One row per customer with order count, spend, first and last order, favourite dish and segment.
WITH per_customer AS (
  SELECT customer_id, count(*) AS orders, sum(total_amount) AS spend,
         min(order_date) AS first_order, max(order_date) AS last_order
  FROM food_orders GROUP BY customer_id
), dishes AS (
  SELECT customer_id, order_item, count(*) AS n FROM food_orders
  WHERE order_item IS NOT NULL GROUP BY customer_id, order_item
), favourite AS (
  SELECT customer_id, order_item FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, order_item ASC) AS r
    FROM dishes) WHERE r = 1
), totals AS (
  SELECT sum(total_amount) AS s, count(total_amount) AS k FROM food_orders
)
SELECT c.customer_id, c.customer_name, coalesce(p.orders, 0) AS orders,
       CAST(coalesce(p.spend, 0) AS DECIMAL(20,2)) AS spend, p.first_order, p.last_order,
       f.order_item AS favourite_item,
       CASE WHEN coalesce(p.spend, 0) * t.k > t.s THEN 'Gold' ELSE 'Silver' END AS segment
FROM customers c
LEFT JOIN per_customer p ON c.customer_id = p.customer_id
LEFT JOIN favourite f ON c.customer_id = f.customer_id
CROSS JOIN totals t
