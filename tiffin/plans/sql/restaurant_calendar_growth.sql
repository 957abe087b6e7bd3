-- Change of delivered rows per restaurant against its previous month with rows, in calendar order.
WITH c AS (
  SELECT o.restaurant_id, date_trunc('month', o.order_date) AS m, count(*) AS n
  FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id
  WHERE d.delivery_status = 'Delivered'
  GROUP BY 1, 2
), l AS (
  SELECT restaurant_id, m, n - lag(n) OVER w AS dn, lag(n) OVER w AS p
  FROM c WINDOW w AS (PARTITION BY restaurant_id ORDER BY m)
)
SELECT restaurant_id, strftime(m, '%m/%Y') AS month_year,
  CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE
    CAST(CAST(sign(dn) * ((abs(dn) * 20000 + p) // (2 * p)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))::VARCHAR || '%'
  END AS monthly_growth
FROM l
