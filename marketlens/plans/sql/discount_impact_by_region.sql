SELECT region, CASE WHEN discount_pct = 0 THEN 'No Discount' WHEN discount_pct <= 0.10 THEN '1-10% Discount'
    WHEN discount_pct <= 0.20 THEN '11-20% Discount' WHEN discount_pct <= 0.30 THEN '21-30% Discount'
    ELSE '30%+ Discount' END AS discount_bucket, count(DISTINCT order_id) AS total_orders,
  round(sum(net), 2)::DOUBLE AS net_revenue, round(sum(profit), 2)::DOUBLE AS gross_profit,
  round(CAST(CAST((avg(profit_margin_pct) * 100) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_profit_margin_pct
FROM fact_sales GROUP BY 1, 2
