SELECT product_category, count(DISTINCT order_id) AS total_orders,
  sum(quantity)::BIGINT AS total_units_sold, count(DISTINCT customer_id) AS unique_customers,
  round(sum(net), 2)::DOUBLE AS net_revenue, round(sum(profit), 2)::DOUBLE AS gross_profit,
  round(avg(unit_price_local), 2)::DOUBLE AS avg_unit_price, round(avg(cost_per_unit_local), 2)::DOUBLE AS avg_unit_cost,
  round(CAST(CAST((avg(profit_margin_pct) * 100) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_profit_margin_pct,
  round(CAST(CAST(((CAST(sum(net) AS DOUBLE) / NULLIF(CAST(sum(sum(net)) OVER () AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS revenue_contribution_pct,
  round(CAST(CAST(((CAST(sum(quantity) AS DOUBLE) / NULLIF(CAST(sum(sum(quantity)) OVER () AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS volume_contribution_pct,
  round(CAST(CAST((CAST(sum(net) AS DOUBLE) / NULLIF(sum(quantity), 0)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS revenue_per_unit,
  CAST(rank() OVER (ORDER BY sum(net) DESC NULLS FIRST) AS INT) AS revenue_rank,
  CAST(rank() OVER (ORDER BY sum(quantity) DESC NULLS FIRST) AS INT) AS volume_rank,
  TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM fact_sales GROUP BY product_category
