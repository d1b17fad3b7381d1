SELECT count(*) AS total_customers,
  sum(CASE WHEN customer_segment = 'Premium' THEN 1 ELSE 0 END)::BIGINT AS premium_customers,
  sum(CASE WHEN customer_segment = 'Regular' THEN 1 ELSE 0 END)::BIGINT AS regular_customers,
  sum(CASE WHEN customer_segment = 'Budget' THEN 1 ELSE 0 END)::BIGINT AS budget_customers,
  sum(CASE WHEN churn_risk = 'High Risk' THEN 1 ELSE 0 END)::BIGINT AS high_risk_churn,
  sum(CASE WHEN churn_risk = 'Medium Risk' THEN 1 ELSE 0 END)::BIGINT AS medium_risk_churn,
  sum(CASE WHEN churn_risk = 'Low Risk' THEN 1 ELSE 0 END)::BIGINT AS low_risk_churn,
  round(sum(clv_exact), 2)::DOUBLE AS total_clv, round(avg(clv_exact), 2)::DOUBLE AS avg_clv_per_customer,
  round(CAST(CAST((avg(total_orders)) AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS avg_orders_per_customer
FROM dim_customer_segments
