-- Orders per restaurant and orders placed outside its stated opening hours (null when the hours are not understood).
WITH r AS (
  SELECT DISTINCT restaurant_id, restaurant_name, opening_hours FROM restaurants
), parts AS (
  SELECT restaurant_id, restaurant_name, opening_hours, trim(u.p) AS part
  FROM r, unnest(string_split(opening_hours, ',')) AS u(p)
  WHERE lower(trim(opening_hours)) <> '24 hours'
), g AS (
  SELECT *, regexp_full_match(part, '(\d{1,2}):(\d{2})\s*([AaPp][Mm])?\s*-\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])?') AS ok,
    TRY_CAST(regexp_extract(part, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])?\s*-\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])?$', 1) AS INTEGER) AS h1,
    TRY_CAST(regexp_extract(part, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])?\s*-\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])?$', 2) AS INTEGER) AS m1,
    upper(regexp_extract(part, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])?\s*-\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])?$', 3)) AS p1,
    TRY_CAST(regexp_extract(part, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])?\s*-\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])?$', 4) AS INTEGER) AS h2,
    TRY_CAST(regexp_extract(part, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])?\s*-\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])?$', 5) AS INTEGER) AS m2,
    upper(regexp_extract(part, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])?\s*-\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])?$', 6)) AS p2
  FROM parts
), iv AS (
  SELECT restaurant_id, restaurant_name, opening_hours,
    CASE WHEN NOT ok THEN NULL
         WHEN p1 = '' THEN CASE WHEN (h1 < 24 AND m1 < 60) OR (h1 = 24 AND m1 = 0) THEN h1 * 3600 + m1 * 60 END
         ELSE CASE WHEN h1 BETWEEN 1 AND 12 AND m1 < 60
                   THEN (h1 % 12 + CASE WHEN p1 = 'PM' THEN 12 ELSE 0 END) * 3600 + m1 * 60 END END AS s,
    CASE WHEN NOT ok THEN NULL
         WHEN p2 = '' THEN CASE WHEN (h2 < 24 AND m2 < 60) OR (h2 = 24 AND m2 = 0) THEN h2 * 3600 + m2 * 60 END
         ELSE CASE WHEN h2 BETWEEN 1 AND 12 AND m2 < 60
                   THEN (h2 % 12 + CASE WHEN p2 = 'PM' THEN 12 ELSE 0 END) * 3600 + m2 * 60 END END AS e
  FROM g
  UNION ALL
  SELECT restaurant_id, restaurant_name, opening_hours, 0, 86400 FROM r WHERE lower(trim(opening_hours)) = '24 hours'
), known AS (
  SELECT restaurant_id, restaurant_name, opening_hours FROM iv
  GROUP BY ALL HAVING bool_and(s IS NOT NULL AND e IS NOT NULL)
), o AS (
  SELECT restaurant_id, order_time FROM food_orders WHERE restaurant_id IS NOT NULL
), per_row AS (
  SELECT r.restaurant_id, r.restaurant_name, r.opening_hours, o.order_time,
         k.restaurant_id IS NOT NULL AS understood,
         EXISTS (SELECT 1 FROM iv i WHERE i.restaurant_id = r.restaurant_id
                   AND i.restaurant_name = r.restaurant_name AND i.opening_hours = r.opening_hours
                   AND CASE WHEN i.s < i.e THEN (o.order_time // 60) * 60 >= i.s AND (o.order_time // 60) * 60 < i.e
                            ELSE (o.order_time // 60) * 60 >= i.s OR (o.order_time // 60) * 60 < i.e END) AS open
  FROM r
  LEFT JOIN known k ON k.restaurant_id = r.restaurant_id AND k.restaurant_name = r.restaurant_name
                   AND k.opening_hours = r.opening_hours
  LEFT JOIN o ON o.restaurant_id = r.restaurant_id
)
SELECT restaurant_id, restaurant_name, opening_hours, count(order_time) AS orders,
       CASE WHEN bool_or(understood) THEN count(order_time) FILTER (WHERE NOT open) END AS outside_hours_orders
FROM per_row GROUP BY restaurant_id, restaurant_name, opening_hours
