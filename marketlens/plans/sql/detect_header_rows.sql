SELECT 'SALES_ORDERS' AS table_name, count(*) FILTER (WHERE order_id IS NOT DISTINCT FROM 'order_id'
  AND order_date IS NOT DISTINCT FROM 'order_date' AND customer_id IS NOT DISTINCT FROM 'customer_id'
  AND product_id IS NOT DISTINCT FROM 'product_id' AND product_category IS NOT DISTINCT FROM 'product_category'
  AND country IS NOT DISTINCT FROM 'country' AND region IS NOT DISTINCT FROM 'region'
  AND currency_code IS NOT DISTINCT FROM 'currency_code' AND sales_channel IS NOT DISTINCT FROM 'sales_channel'
  AND payment_method IS NOT DISTINCT FROM 'payment_method' AND source_file IS NOT DISTINCT FROM 'source_file') AS header_rows
FROM sales_orders
UNION ALL SELECT 'CUSTOMERS', (SELECT count(*) FROM customers) - (SELECT count(*) FROM landed_customers)
UNION ALL SELECT 'PRODUCTS', (SELECT count(*) FROM products) - (SELECT count(*) FROM landed_products)
