, order_days AS (
  SELECT DISTINCT customer_id, order_date FROM clean_sales WHERE customer_id IS NOT NULL AND order_date < DATE '2025-01-01'
),
gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM order_days
)
SELECT customer_id, count(*) AS order_days, median(gap)::DOUBLE AS median_gap_days,
  CAST(DATE '2025-01-01' - max(order_date) AS INT) AS days_since_last_order,
  (DATE '2025-01-01' - max(order_date)) / median(gap)::DOUBLE AS overdue_ratio
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
