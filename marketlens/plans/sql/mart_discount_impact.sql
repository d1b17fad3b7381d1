SELECT CASE WHEN discount_pct = 0 THEN 'No Discount' WHEN discount_pct <= 0.10 THEN '1-10% Discount'
    WHEN discount_pct <= 0.20 THEN '11-20% Discount' WHEN discount_pct <= 0.30 THEN '21-30% Discount'
    ELSE '30%+ Discount' END AS discount_bucket, count(DISTINCT order_id) AS total_orders,
  round(sum(gross), 2)::DOUBLE AS gross_revenue, round(sum(disc), 2)::DOUBLE AS total_discount_amount,
  round(sum(net), 2)::DOUBLE AS net_revenue, round(sum(profit), 2)::DOUBLE AS gross_profit,
  round(CAST(CAST((avg(profit_margin_pct) * 100) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_profit_margin_pct,
  round(avg(discount_pct) * 100, 2)::DOUBLE AS avg_discount_pct, round(avg(net), 2)::DOUBLE AS avg_order_value,
  sum(quantity)::BIGINT AS total_units_sold,
  round(CAST(CAST((CAST(sum(net) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS revenue_per_order,
  TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM fact_sales GROUP BY 1
