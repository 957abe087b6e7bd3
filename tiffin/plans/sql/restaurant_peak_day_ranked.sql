-- Busiest weekday per restaurant name with its rank and the day padded to nine characters.
WITH c AS (
  SELECT r.restaurant_name, dayname(o.order_date) AS day_name, count(*) AS order_count
  FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id GROUP BY 1, 2
), k AS (
  SELECT *, CAST(rank() OVER (PARTITION BY restaurant_name ORDER BY order_count DESC) AS INTEGER) AS rnk FROM c
)
SELECT restaurant_name, rpad(day_name, 9, ' ') AS day, order_count AS total_orders, rnk AS rank
FROM k WHERE rnk = 1
