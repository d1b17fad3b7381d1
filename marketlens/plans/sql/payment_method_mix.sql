SELECT region, payment_method, count(DISTINCT order_id) AS total_orders,
  round(sum(net), 2)::DOUBLE AS net_revenue,
  round(CAST(CAST(((CAST(count(DISTINCT order_id) AS DOUBLE) / NULLIF(CAST(sum(count(DISTINCT order_id)) OVER (PARTITION BY region) AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS order_share_pct
FROM fact_sales GROUP BY region, payment_method
