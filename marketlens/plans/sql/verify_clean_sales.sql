SELECT count(*) AS total_records, count(DISTINCT order_id) AS unique_order_ids,
  sum(CASE WHEN quantity < 0 THEN 1 ELSE 0 END)::BIGINT AS negative_quantities,
  sum(CASE WHEN discount_pct IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_discounts,
  min(quantity) AS min_quantity, max(discount_pct) AS max_discount
FROM clean_sales
