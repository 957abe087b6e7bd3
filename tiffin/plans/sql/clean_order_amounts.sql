-- Orders with a missing amount replaced by 0.00.
SELECT order_id, customer_id, restaurant_id, order_item, order_date, order_time, order_status,
       CAST(coalesce(total_amount, 0) AS DECIMAL(10,2)) AS total_amount
FROM food_orders
