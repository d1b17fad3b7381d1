SELECT cohort_month, months_since_first, cohort_size, active_customers,
  round(CAST(CAST(((CAST(active_customers AS DOUBLE) / NULLIF(CAST(cohort_size AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS retention_pct FROM (
  SELECT first_month AS cohort_month,
    CAST(date_diff('month', first_month, order_month) AS INT) AS months_since_first,
    count(*) AS active_customers,
    max(count(*)) FILTER (WHERE order_month = first_month) OVER (PARTITION BY first_month) AS cohort_size
  FROM (SELECT customer_id, order_month, min(order_month) OVER (PARTITION BY customer_id) AS first_month FROM (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month FROM fact_sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL))
  GROUP BY first_month, order_month)
