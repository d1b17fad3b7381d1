, run_dates AS (
  SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS run_date
),
metrics_then AS (
  SELECT run_date, customer_id, sum(net)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders,
    run_date - max(order_date) AS recency
  FROM run_dates JOIN fact_sales ON order_date < run_date GROUP BY run_date, customer_id
),
limits_then AS (
  SELECT run_date, quantile_cont(revenue, 0.33) AS r33, quantile_cont(revenue, 0.67) AS r67,
    quantile_cont(orders::DOUBLE, 0.33) AS o33, quantile_cont(orders::DOUBLE, 0.67) AS o67
  FROM metrics_then GROUP BY run_date
)
SELECT run_date,
  CASE WHEN revenue >= r67 AND orders >= o67 AND recency <= 90 THEN 'Premium'
       WHEN revenue >= r33 AND orders >= o33 AND recency <= 180 THEN 'Regular' ELSE 'Budget' END AS customer_segment,
  CASE WHEN recency > 180 THEN 'High Risk' WHEN recency > 90 THEN 'Medium Risk' ELSE 'Low Risk' END AS churn_risk,
  count(*) AS customers, sum(revenue) AS total_clv
FROM metrics_then JOIN limits_then USING (run_date) WHERE customer_id IS NOT NULL GROUP BY ALL
