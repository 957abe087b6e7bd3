-- The four null audits.
SELECT 'customers_reg_date' AS audit, count(*) FILTER (WHERE reg_date IS NULL) AS null_rows FROM customers
UNION ALL
SELECT 'restaurants_name_city_hours', count(*) FILTER (WHERE restaurant_name IS NULL OR city IS NULL OR opening_hours IS NULL)
FROM restaurants
UNION ALL
SELECT 'orders_item_date_time_status_amount', count(*) FILTER (WHERE order_item IS NULL OR order_date IS NULL
  OR order_time IS NULL OR order_status IS NULL OR total_amount IS NULL) FROM food_orders
UNION ALL
SELECT 'deliveries_order_status_time_rider', count(*) FILTER (WHERE order_id IS NULL OR delivery_status IS NULL
  OR delivery_time IS NULL OR rider_id IS NULL) FROM deliveries
