SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
  round(sum(net), 2)::DOUBLE AS total_net_revenue, round(sum(profit), 2)::DOUBLE AS total_gross_profit,
  round(CAST(CAST((avg(profit_margin_pct) * 100) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_profit_margin_pct,
  round(CAST(CAST(((CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(net) AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS overall_profit_margin_pct
FROM fact_sales
