SELECT region, count(DISTINCT order_id) AS total_orders,
  count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products_sold,
  round(sum(gross), 2)::DOUBLE AS gross_revenue, round(sum(disc), 2)::DOUBLE AS total_discounts_given,
  round(sum(net), 2)::DOUBLE AS net_revenue, round(sum(cost), 2)::DOUBLE AS total_cost, round(sum(profit), 2)::DOUBLE AS gross_profit,
  round(CAST(CAST((avg(profit_margin_pct) * 100) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_profit_margin_pct,
  round(CAST(CAST(((CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(net) AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS overall_profit_margin_pct,
  round(avg(net), 2)::DOUBLE AS avg_order_value,
  round(avg(discount_pct) * 100, 2)::DOUBLE AS avg_discount_rate_pct,
  CAST(rank() OVER (ORDER BY sum(profit) DESC NULLS FIRST) AS INT) AS profit_rank,
  TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM fact_sales GROUP BY region
