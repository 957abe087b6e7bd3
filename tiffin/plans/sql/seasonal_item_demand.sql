-- Orders per item and season, years pooled.
SELECT order_item,
  CASE WHEN month(order_date) IN (11, 12, 1, 2) THEN 'Winter'
       WHEN month(order_date) IN (3, 4) THEN 'Spring'
       WHEN month(order_date) IN (5, 6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS seasons,
  count(*) AS diff_order_item_count
FROM food_orders GROUP BY 1, 2 ORDER BY order_item, diff_order_item_count DESC
