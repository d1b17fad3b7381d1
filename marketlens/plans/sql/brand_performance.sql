SELECT brand, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_units,
  round(sum(net), 2)::DOUBLE AS net_revenue, round(sum(profit), 2)::DOUBLE AS gross_profit,
  round(CAST(CAST(((CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(net) AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS overall_profit_margin_pct,
  CAST(rank() OVER (ORDER BY sum(profit) DESC NULLS FIRST) AS INT) AS profit_rank
FROM fact_sales GROUP BY brand
