-- Per first-order-month cohort and month offset: active customers, cohort size, retention percent.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM food_orders WHERE customer_id IS NOT NULL
), first AS (
  SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month
), offsets AS (
  SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM active a JOIN first f ON a.customer_id = f.customer_id GROUP BY 1, 2
)
SELECT o.cohort_month, o.months_since, o.active_customers, s.cohort_size,
       CAST(CAST((o.active_customers * 20000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS retention_pct
FROM offsets o JOIN sizes s ON o.cohort_month = s.cohort_month
