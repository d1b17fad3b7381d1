SELECT order_day_of_week,
  CASE order_day_of_week WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
    WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END AS day_name,
  count(DISTINCT order_id) AS total_orders, round(sum(net), 2)::DOUBLE AS net_revenue, round(avg(net), 2)::DOUBLE AS avg_order_value
FROM fact_sales GROUP BY order_day_of_week
