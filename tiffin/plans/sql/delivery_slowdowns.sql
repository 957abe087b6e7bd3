WITH rows_ AS (
    SELECT lower(trim(r.city, ' ')) AS city, o.order_date AS day, ((d.delivery_time - o.order_time + 86400) % 86400) // 60 AS minutes
    FROM deliveries d JOIN food_orders o USING (order_id) JOIN restaurants r USING (restaurant_id)
    WHERE d.delivery_status = 'Delivered' AND d.delivery_time IS NOT NULL AND r.city IS NOT NULL
), history AS (
    SELECT city, min(day) AS first, max(day) AS final FROM rows_ GROUP BY city
), daily AS (
    SELECT city, day, count(*)::DOUBLE AS n, sum(minutes)::DOUBLE AS m, sum(minutes * minutes)::DOUBLE AS q FROM rows_ GROUP BY ALL
), days AS (
    SELECT city, first, final, unnest(generate_series(first, final, INTERVAL 1 DAY))::DATE AS day FROM history
), sides AS (
    SELECT c.city, c.day, sum(n) FILTER (WHERE d.day < c.day) AS n0, sum(n) FILTER (WHERE d.day >= c.day) AS n1,
           sum(m) FILTER (WHERE d.day < c.day) AS m0, sum(m) FILTER (WHERE d.day >= c.day) AS m1,
           sum(q) FILTER (WHERE d.day < c.day) AS q0, sum(q) FILTER (WHERE d.day >= c.day) AS q1
    FROM days c JOIN daily d ON d.city = c.city AND d.day BETWEEN c.day - 28 AND c.day + 27
    WHERE c.day - 28 >= c.first AND c.day + 27 <= c.final GROUP BY ALL
), parts AS (
    SELECT city, day, abs(m1 / n1 - m0 / n0) AS gap,
           sqrt((q0 - m0 * m0 / n0) / (n0 - 1) / n0 + (q1 - m1 * m1 / n1) / (n1 - 1) / n1) AS error
    FROM sides WHERE n0 >= 30 AND n1 >= 30
), scores AS (
    SELECT city, day, CASE WHEN error > 0 THEN gap / error WHEN gap > 0 THEN 'infinity'::DOUBLE END AS score FROM parts
), changes AS (
    SELECT city, day FROM scores s WHERE score >= 5
      AND NOT EXISTS (SELECT 1 FROM scores o WHERE o.city = s.city AND o.day BETWEEN s.day - 27 AND s.day - 1 AND o.score >= s.score)
      AND NOT EXISTS (SELECT 1 FROM scores o WHERE o.city = s.city AND o.day BETWEEN s.day + 1 AND s.day + 27 AND o.score > s.score)
), starts AS (
    SELECT city, day AS first_day FROM changes UNION SELECT city, first FROM history
), periods AS (
    SELECT city, first_day, coalesce(lead(first_day) OVER (PARTITION BY city ORDER BY first_day) - 1, final) AS last_day
    FROM starts JOIN history USING (city)
), means AS (
    SELECT p.city, first_day, last_day, count(*) AS deliveries,
           ((sum(minutes) * 200 + count(*)) // (2 * count(*)) / 100)::DECIMAL(20, 2) AS avg_minutes
    FROM periods p JOIN rows_ r ON r.city = p.city AND r.day BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT *, (avg_minutes - lag(avg_minutes) OVER (PARTITION BY city ORDER BY first_day))::DECIMAL(20, 2) AS change FROM means
