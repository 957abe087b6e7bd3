-- Mean amount per customer name with more than 750 orders, rounded half away from zero.
WITH g AS (
  SELECT c.customer_name, count(*) AS n, count(o.total_amount) AS k,
         CAST(sum(o.total_amount) * 100 AS HUGEINT) AS cents
  FROM food_orders o JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_name
)
SELECT customer_name,
       CAST(CAST(sign(cents) * ((abs(cents) * 2 + k) // (2 * k)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2))
         AS average_order_value
FROM g WHERE n > 750
