, used_keys AS (
  SELECT 'customer' AS key_type, customer_id AS sales_key, order_date FROM clean_sales
  UNION ALL SELECT 'product', product_id, order_date FROM clean_sales
),
known_keys AS (
  SELECT 'customer' AS key_type, customer_id AS known_key FROM clean_customers
  UNION SELECT 'product', product_id FROM clean_products
)
SELECT key_type, sales_key, count(*) AS sales_rows, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  (SELECT min(known_key) FROM known_keys k
   WHERE k.key_type = u.key_type AND lower(trim(known_key, ' ')) = lower(trim(sales_key, ' '))) AS suggested_key
FROM used_keys u
WHERE sales_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM known_keys k WHERE k.key_type = u.key_type AND k.known_key = u.sales_key)
GROUP BY key_type, sales_key
