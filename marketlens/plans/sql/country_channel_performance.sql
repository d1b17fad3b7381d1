SELECT country, sales_channel, count(DISTINCT order_id) AS total_orders,
  count(DISTINCT customer_id) AS unique_customers, round(sum(net), 2)::DOUBLE AS net_revenue, round(sum(profit), 2)::DOUBLE AS gross_profit,
  round(CAST(CAST(((CAST(sum(net) AS DOUBLE) / NULLIF(CAST(sum(sum(net)) OVER (PARTITION BY country) AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS share_of_country_revenue_pct
FROM fact_sales GROUP BY country, sales_channel
