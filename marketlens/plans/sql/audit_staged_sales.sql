SELECT count(*) AS total_records,
  count(*) - count(DISTINCT order_id) AS duplicate_order_ids,
  sum(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_dates,
  sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_customers,
  sum(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_products,
  sum(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_quantities,
  sum(CASE WHEN discount_pct IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_discounts,
  sum(CASE WHEN unit_price_local IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_prices,
  sum(CASE WHEN quantity < 0 THEN 1 ELSE 0 END)::BIGINT AS negative_quantities,
  sum(CASE WHEN unit_price_local = 0 THEN 1 ELSE 0 END)::BIGINT AS zero_prices
FROM staged_sales
