SELECT currency_code, count(DISTINCT order_id) AS total_orders, count(DISTINCT country) AS countries,
  round(sum(net), 2)::DOUBLE AS net_revenue_local, round(sum(profit), 2)::DOUBLE AS gross_profit_local,
  round(CAST(CAST(((CAST(sum(net) AS DOUBLE) / NULLIF(CAST(sum(sum(net)) OVER () AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS share_of_mixed_total_pct
FROM fact_sales GROUP BY currency_code
