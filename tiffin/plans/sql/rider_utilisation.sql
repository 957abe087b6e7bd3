WITH shifts AS (
    SELECT DISTINCT rider_id, shift_date, start_time, CASE WHEN end_time < start_time THEN end_time + 86400 ELSE end_time END AS until
    FROM rider_shifts WHERE rider_id IS NOT NULL AND end_time IS NOT NULL AND end_time <> start_time
), pieces AS (
    SELECT rider_id, shift_date AS day, start_time AS since, least(until, 86400) AS until FROM shifts
    UNION ALL
    SELECT rider_id, shift_date + 1, 0, until - 86400 FROM shifts WHERE until > 86400
), edges AS (
    SELECT rider_id, day, edge, lead(edge) OVER (PARTITION BY rider_id, day ORDER BY edge) AS following
    FROM (SELECT rider_id, day, since AS edge FROM pieces UNION SELECT rider_id, day, until FROM pieces)
), active AS (
    SELECT rider_id, day, sum(following - edge) AS seconds FROM edges
    WHERE EXISTS (SELECT 1 FROM pieces p WHERE p.rider_id = edges.rider_id AND p.day = edges.day
                  AND p.since <= edge AND p.until >= following)
    GROUP BY ALL
), delivered AS (
    SELECT d.rider_id, o.order_date + CASE WHEN d.delivery_time < o.order_time THEN 1 ELSE 0 END AS day, count(*) AS n
    FROM deliveries d JOIN food_orders o USING (order_id)
    WHERE d.delivery_status = 'Delivered' AND d.rider_id IS NOT NULL
    GROUP BY ALL
)
SELECT rider_id, day, coalesce(seconds, 0)::BIGINT AS active_seconds, coalesce(n, 0)::BIGINT AS delivered,
       ((coalesce(n, 0) * 720000 + seconds) // (2 * seconds) / 100)::DECIMAL(20, 2) AS delivered_per_hour
FROM active FULL JOIN delivered USING (rider_id, day)
