-- New serial ids above the largest order id for loaded feed orders the table does not hold.
WITH f AS (
  SELECT source_file, line_no, received_at, order_id AS raw_order_id,
         trim(order_id) AS oid, trim(customer_id) AS cid, trim(restaurant_id) AS rid, order_item AS item,
         trim(order_date) AS dt, trim(order_time) AS tm, order_status AS st, trim(total_amount) AS amt
  FROM order_feed
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(oid, '[0-9]+') THEN TRY_CAST(oid AS BIGINT) END AS v_order_id,
    CASE WHEN regexp_full_match(cid, '[0-9]+') THEN TRY_CAST(cid AS BIGINT) END AS v_customer_id,
    CASE WHEN regexp_full_match(rid, '[0-9]+') THEN TRY_CAST(rid AS BIGINT) END AS v_restaurant_id,
    CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END
      AS v_date,
    CASE WHEN regexp_full_match(tm, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN
      CAST(substr(tm, 1, 2) AS INTEGER) * 3600 + CAST(substr(tm, 4, 2) AS INTEGER) * 60 + CAST(substr(tm, 7, 2) AS INTEGER)
    END AS v_time,
    CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(amt AS DECIMAL(38,2)) END AS v_amt
  FROM f
), v AS (
  SELECT *,
    CASE
      WHEN v_order_id IS NULL THEN 'order_id'
      WHEN NOT (coalesce(cid, '') = '' OR v_customer_id IS NOT NULL) THEN 'customer_id'
      WHEN NOT (coalesce(rid, '') = '' OR v_restaurant_id IS NOT NULL) THEN 'restaurant_id'
      WHEN NOT (coalesce(item, '') = '' OR length(item) <= 255) THEN 'order_item'
      WHEN v_date IS NULL THEN 'order_date'
      WHEN v_time IS NULL THEN 'order_time'
      WHEN NOT (coalesce(st, '') = '' OR length(st) <= 20) THEN 'order_status'
      WHEN NOT (coalesce(amt, '') = '' OR (v_amt IS NOT NULL AND abs(v_amt) < 100000000)) THEN 'total_amount'
    END AS reason
  FROM p
), cand AS (
  SELECT received_at, source_file, line_no,
         v_order_id AS order_id, v_customer_id AS customer_id, v_restaurant_id AS restaurant_id,
         CASE WHEN coalesce(item, '') = '' THEN NULL ELSE item END AS order_item,
         v_date AS order_date, v_time AS order_time,
         CASE WHEN coalesce(st, '') = '' THEN 'Pending' ELSE st END AS order_status,
         CAST(CASE WHEN coalesce(amt, '') = '' THEN 0 ELSE v_amt END AS DECIMAL(10,2)) AS total_amount
  FROM v WHERE reason IS NULL
), ranked AS (
  -- Latest arrival wins, then the greater file and line, then the greater values in column order.
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC, line_no DESC,
    customer_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, order_item DESC NULLS LAST, order_date DESC,
    order_time DESC, order_status DESC, total_amount DESC) AS rn
  FROM cand
), loaded AS (
  SELECT order_id, customer_id, restaurant_id, order_item, order_date, order_time, order_status, total_amount
  FROM ranked WHERE rn = 1
), fresh AS (
  SELECT order_id AS source_order_id, order_date, order_time FROM loaded l
  WHERE NOT EXISTS (SELECT 1 FROM food_orders o WHERE o.order_id = l.order_id)
)
SELECT source_order_id,
       (SELECT coalesce(max(order_id), 0) FROM food_orders)
         + row_number() OVER (ORDER BY order_date, order_time, source_order_id) AS new_id
FROM fresh
