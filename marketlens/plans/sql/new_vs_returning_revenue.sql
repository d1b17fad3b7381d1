SELECT order_month,
  count(*) FILTER (WHERE order_month = first_month) AS new_customers,
  count(*) FILTER (WHERE order_month > first_month) AS returning_customers,
  round(COALESCE(sum(rev) FILTER (WHERE order_month = first_month), 0), 2)::DOUBLE AS new_customer_revenue,
  round(COALESCE(sum(rev) FILTER (WHERE order_month > first_month), 0), 2)::DOUBLE AS returning_customer_revenue
FROM (SELECT customer_id, order_month, rev, min(order_month) OVER (PARTITION BY customer_id) AS first_month FROM (
  SELECT customer_id, date_trunc('month', order_date)::DATE AS order_month, sum(net) AS rev FROM fact_sales
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2))
GROUP BY order_month
