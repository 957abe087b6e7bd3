-- Revenue change against the previous month with orders, as percent text with two decimals.
WITH m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS yr, CAST(month(order_date) AS INTEGER) AS mon,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS cents
  FROM food_orders GROUP BY 1, 2
), l AS (
  SELECT yr, mon, cents - lag(cents) OVER (ORDER BY yr, mon) AS n, lag(cents) OVER (ORDER BY yr, mon) AS d FROM m
)
SELECT yr, mon,
  CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL ELSE
    CAST(CAST(sign(n) * sign(d) * ((abs(n) * 20000 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
         AS DECIMAL(38,2))::VARCHAR || '%' END AS mom_growth
FROM l
