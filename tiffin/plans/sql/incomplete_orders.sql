-- Orders missing item, date, time, status or amount.
SELECT * FROM food_orders
WHERE order_item IS NULL OR order_date IS NULL OR order_time IS NULL OR order_status IS NULL OR total_amount IS NULL
