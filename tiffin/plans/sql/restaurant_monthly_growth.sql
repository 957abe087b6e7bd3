-- Change of delivered rows per restaurant against the previous 'MM/yyyy' label in text order, 2024 left out.
WITH c AS (
  SELECT o.restaurant_id, strftime(o.order_date, '%m/%Y') AS month_year, count(*) AS n
  FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id
  WHERE d.delivery_status = 'Delivered' AND NOT (o.order_date >= DATE '2024-01-01' AND o.order_date < DATE '2025-01-01')
  GROUP BY 1, 2
), l AS (
  SELECT restaurant_id, month_year, n - lag(n) OVER w AS dn, lag(n) OVER w AS p
  FROM c WINDOW w AS (PARTITION BY restaurant_id ORDER BY month_year)
)
SELECT restaurant_id, month_year,
  CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE
    CAST(CAST(sign(dn) * ((abs(dn) * 20000 + p) // (2 * p)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))::VARCHAR || '%'
  END AS monthly_growth
FROM l
