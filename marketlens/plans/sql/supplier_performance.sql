SELECT supplier_name, count(DISTINCT product_id) AS products_sold,
  sum(quantity)::BIGINT AS total_units, round(sum(net), 2)::DOUBLE AS net_revenue, round(sum(profit), 2)::DOUBLE AS gross_profit,
  CAST(rank() OVER (ORDER BY sum(net) DESC NULLS FIRST) AS INT) AS revenue_rank
FROM fact_sales GROUP BY supplier_name
