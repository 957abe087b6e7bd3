-- Cities ranked by all-time revenue, gaps after ties, null revenue last.
WITH c AS (
  SELECT r.city, sum(o.total_amount) AS total_rev
  FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id GROUP BY r.city
)
SELECT city, CAST(total_rev AS DECIMAL(20,2)) AS total_rev,
       CAST(rank() OVER (ORDER BY total_rev DESC NULLS LAST) AS INTEGER) AS rnk
FROM c
