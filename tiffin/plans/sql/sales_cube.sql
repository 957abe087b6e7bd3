-- Orders, revenue and distinct customers for every combination of city, month and dish.
SELECT CASE grouping(r.city, date_trunc('month', o.order_date), o.order_item)
         WHEN 0 THEN 'city,month,order_item' WHEN 1 THEN 'city,month' WHEN 2 THEN 'city,order_item' WHEN 3 THEN 'city'
         WHEN 4 THEN 'month,order_item' WHEN 5 THEN 'month' WHEN 6 THEN 'order_item' ELSE 'total' END AS level,
       r.city, CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.order_item,
       count(*) AS orders, CAST(sum(o.total_amount) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT o.customer_id) AS customers
FROM food_orders o JOIN restaurants r ON r.restaurant_id = o.restaurant_id
GROUP BY CUBE (r.city, date_trunc('month', o.order_date), o.order_item)
