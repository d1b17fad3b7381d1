SELECT region, count(net_revenue_local) AS orders_counted,
  quantile_cont(net_revenue_local, 0.25) AS p25, quantile_cont(net_revenue_local, 0.50) AS p50,
  quantile_cont(net_revenue_local, 0.75) AS p75, quantile_cont(net_revenue_local, 0.90) AS p90
FROM fact_sales GROUP BY region
