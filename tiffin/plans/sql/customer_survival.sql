WITH last_year AS (
    SELECT (max(order_date) - INTERVAL 1 YEAR)::DATE AS cutoff FROM food_orders
), lives AS (
    SELECT customer_id, min(order_date) AS first, max(order_date) AS last, any_value(cutoff) AS cutoff
    FROM food_orders, last_year WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(order_date) <= any_value(cutoff)
), ended AS (
    SELECT datediff('month', first, least(last, cutoff)) AS month, last <= cutoff AS lapsed FROM lives
), months AS (
    SELECT m.month, (SELECT count(*) FROM ended e WHERE e.month >= m.month) AS at_risk,
           (SELECT count(*) FROM ended e WHERE e.month = m.month AND lapsed) AS lapsed,
           (SELECT count(*) FROM ended e WHERE e.month = m.month AND NOT lapsed) AS censored
    FROM (SELECT unnest(range(0, (SELECT max(month) + 1 FROM ended))) AS month) m
), shares AS (
    SELECT list(1 - lapsed / at_risk ORDER BY month) AS kept FROM months
)
SELECT month::INTEGER AS month, at_risk, lapsed, censored,
       list_reduce(list_slice(kept, 1, month + 1), lambda a, b: a * b) AS survival
FROM months, shares
