SELECT churn_risk, count(DISTINCT customer_id) AS total_customers,
  round(CAST(CAST(((CAST(count(DISTINCT customer_id) AS DOUBLE) / NULLIF(CAST(sum(count(DISTINCT customer_id)) OVER () AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS pct_of_customer_base,
  sum(CASE WHEN customer_segment = 'Premium' THEN 1 ELSE 0 END)::BIGINT AS premium_customers,
  sum(CASE WHEN customer_segment = 'Regular' THEN 1 ELSE 0 END)::BIGINT AS regular_customers,
  sum(CASE WHEN customer_segment = 'Budget' THEN 1 ELSE 0 END)::BIGINT AS budget_customers,
  round(sum(clv_exact), 2)::DOUBLE AS total_clv_at_risk, round(avg(clv_exact), 2)::DOUBLE AS avg_clv,
  round(CAST(CAST((avg(days_since_last_order)) AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS avg_days_since_last_order,
  min(days_since_last_order) AS min_days_since_last_order, max(days_since_last_order) AS max_days_since_last_order,
  round(CAST(CAST((avg(total_orders)) AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS avg_lifetime_orders, round(CAST(CAST((avg(avg_order_value)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_order_value,
  TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM dim_customer_segments GROUP BY churn_risk
