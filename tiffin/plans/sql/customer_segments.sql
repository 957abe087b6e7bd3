-- Gold when a customer's total spend exceeds the mean single order (compared exactly), else Silver.
WITH per_customer AS (
  SELECT customer_id, sum(total_amount) AS spend, count(*) AS n FROM food_orders GROUP BY customer_id
), totals AS (
  SELECT sum(total_amount) AS s, count(total_amount) AS k FROM food_orders
)
SELECT CASE WHEN p.spend * t.k > t.s THEN 'Gold' ELSE 'Silver' END AS cust_category,
       CAST(sum(p.spend) AS DECIMAL(20,2)) AS total_rev, CAST(sum(p.n) AS BIGINT) AS total_orders
FROM per_customer p, totals t
GROUP BY 1
