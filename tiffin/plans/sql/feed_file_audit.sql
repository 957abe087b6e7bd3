-- Per feed file: rows, exact repeats, invalid rows, distinct valid orders, arrival window, late rows.
-- Arrival times are given as UTC timestamps without a zone.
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
), d AS (
  SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM order_feed) GROUP BY source_file
), a AS (
  SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_rows,
         count(DISTINCT oid) FILTER (WHERE reason IS NULL) AS distinct_orders,
         make_timestamp(epoch_us(min(received_at))) AS first_received,
         make_timestamp(epoch_us(max(received_at))) AS last_received,
         count(*) FILTER (WHERE reason IS NULL
           AND epoch_us(CAST(v_date AS TIMESTAMP)) + CAST(v_time AS BIGINT) * 1000000
               < epoch_us(received_at) - 172800000000) AS late_rows
  FROM v GROUP BY source_file
)
SELECT a.source_file, a.rows, a.rows - d.distinct_rows AS repeated_rows, a.invalid_rows, a.distinct_orders,
       a.first_received, a.last_received, a.late_rows
FROM a JOIN d ON a.source_file = d.source_file
