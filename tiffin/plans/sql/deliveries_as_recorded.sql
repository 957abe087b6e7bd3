WITH history AS {order_version_history}, arrived AS (
    SELECT d.delivery_id, d.order_id, h.order_status, h.total_amount,
           h.order_date::TIMESTAMP + to_seconds(d.delivery_time + CASE WHEN d.delivery_time < h.order_time THEN 86400 ELSE 0 END) AS at
    FROM deliveries d LEFT JOIN history h ON h.order_id = d.order_id AND h.is_current
)
SELECT a.delivery_id, a.order_id, a.at AS delivered_at, h.version, h.order_status, h.total_amount,
       CASE WHEN h.version IS NOT NULL THEN h.order_status IS DISTINCT FROM a.order_status
                                            OR h.total_amount IS DISTINCT FROM a.total_amount END AS restated
FROM arrived a LEFT JOIN history h ON h.order_id = a.order_id AND coalesce(h.valid_from <= a.at, a.at IS NOT NULL)
                                  AND coalesce(h.valid_to > a.at, a.at IS NOT NULL)
