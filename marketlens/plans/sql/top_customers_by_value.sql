SELECT CAST(row_number() OVER (ORDER BY customer_lifetime_value DESC, customer_id ASC) AS INT) AS value_rank,
  customer_id, customer_name, customer_lifetime_value, total_orders, customer_segment
FROM dim_customer_segments WHERE customer_id IS NOT NULL AND customer_lifetime_value IS NOT NULL
ORDER BY customer_lifetime_value DESC, customer_id ASC LIMIT 10
