SELECT product_id, max(product_name) AS product_name, count(DISTINCT order_id) AS total_orders,
  sum(quantity)::BIGINT AS total_units, round(sum(net), 2)::DOUBLE AS net_revenue, max(order_date) AS last_order_date
FROM fact_sales WHERE is_active = FALSE GROUP BY product_id
