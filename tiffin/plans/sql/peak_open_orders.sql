WITH open_orders AS (
    SELECT lower(trim(r.city, ' ')) AS city, o.order_id, o.order_date, o.order_time AS since,
           o.order_time + max((d.delivery_time - o.order_time + 86400) % 86400) AS until
    FROM food_orders o JOIN restaurants r USING (restaurant_id) JOIN deliveries d USING (order_id)
    WHERE r.city IS NOT NULL AND d.delivery_status = 'Delivered' AND d.delivery_time IS NOT NULL
    GROUP BY r.city, o.order_id, o.order_date, o.order_time
), pieces AS (
    SELECT city, order_date AS day, since, least(until, 86400) AS until FROM open_orders WHERE until > since
    UNION ALL
    SELECT city, order_date + 1, 0, until - 86400 FROM open_orders WHERE until > 86400
), counted AS (
    SELECT a.city, a.day, a.since AS moment, (SELECT count(*) FROM pieces b WHERE b.city = a.city AND b.day = a.day
                                         AND b.since <= a.since AND b.until > a.since) AS n
    FROM (SELECT DISTINCT city, day, since FROM pieces) a
)
SELECT city, day, max(n) AS peak, min(moment) FILTER (WHERE n = best) AS peak_time
FROM (SELECT *, max(n) OVER (PARTITION BY city, day) AS best FROM counted) GROUP BY city, day
