-- Dense revenue rank of every restaurant name within its city since 2023-09-02.
WITH rev AS (
  SELECT r.restaurant_name, r.city, sum(o.total_amount) AS revenue
  FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
  WHERE o.order_date >= DATE '2023-09-02'
  GROUP BY r.restaurant_name, r.city
)
SELECT city, restaurant_name, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY city ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rnk
FROM rev
