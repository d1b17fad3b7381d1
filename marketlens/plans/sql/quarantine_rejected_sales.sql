SELECT order_id, order_date, customer_id, product_id, product_category, country, region, currency_code,
  sales_channel, payment_method, quantity, unit_price_local, cost_per_unit_local, discount_pct, loaded_at, source_file,
  staged_at, CASE WHEN first_rank > 1 THEN 'duplicate_order_id' ELSE 'non_positive_quantity' END AS reject_reason
FROM ranked_sales WHERE first_rank > 1 OR quantity IS NULL OR quantity <= 0
