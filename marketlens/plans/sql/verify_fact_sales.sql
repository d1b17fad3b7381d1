SELECT count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
  count(DISTINCT product_id) AS unique_products,
  sum(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_product_info,
  sum(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_customer_info,
  round(sum(net), 2)::DOUBLE AS total_net_revenue, round(sum(profit), 2)::DOUBLE AS total_gross_profit,
  round(CAST(CAST((avg(profit_margin_pct) * 100) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_profit_margin_pct
FROM fact_sales
