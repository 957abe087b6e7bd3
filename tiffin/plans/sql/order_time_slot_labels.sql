-- Two-hour slot counts labelled 'HH:00 - HH:00', the end of the day written 00.
WITH s AS (SELECT (order_time // 3600) // 2 * 2 AS st, count(*) AS n FROM food_orders GROUP BY 1)
SELECT printf('%02d:00 - %02d:00', st, (st + 2) % 24) AS time_slot, n AS order_count
FROM s ORDER BY order_count DESC
