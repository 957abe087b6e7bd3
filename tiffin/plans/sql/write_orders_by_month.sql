-- Orders with the first day of their order month.
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM food_orders
