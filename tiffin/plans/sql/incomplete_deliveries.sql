-- Deliveries missing order, status, time or rider.
SELECT * FROM deliveries
WHERE order_id IS NULL OR delivery_status IS NULL OR delivery_time IS NULL OR rider_id IS NULL
