SELECT * FROM (
  SELECT 'CUSTOMERS' AS table_name, customer_id AS record_id, customer_name AS record_name,
    CASE WHEN customer_id IS NOT DISTINCT FROM 'customer_id' AND customer_name IS NOT DISTINCT FROM 'customer_name'
      AND email IS NOT DISTINCT FROM 'email' AND gender IS NOT DISTINCT FROM 'gender'
      AND date_of_birth IS NOT DISTINCT FROM 'date_of_birth' AND signup_date IS NOT DISTINCT FROM 'signup_date'
      AND country IS NOT DISTINCT FROM 'country' AND city IS NOT DISTINCT FROM 'city' THEN 'header_row'
      WHEN customer_id IS NULL THEN 'missing_customer_id' WHEN customer_name IS NULL THEN 'missing_name'
      WHEN email IS NULL THEN 'missing_email' END AS reject_reason
  FROM customers
  UNION ALL
  SELECT 'PRODUCTS', product_id, product_name,
    CASE WHEN product_id IS NOT DISTINCT FROM 'product_id' AND product_name IS NOT DISTINCT FROM 'product_name'
      AND product_category IS NOT DISTINCT FROM 'product_category' AND brand IS NOT DISTINCT FROM 'brand'
      AND supplier_name IS NOT DISTINCT FROM 'supplier_name' AND is_active IS NOT DISTINCT FROM 'is_active' THEN 'header_row'
      WHEN product_id IS NULL THEN 'missing_product_id' WHEN product_name IS NULL THEN 'missing_name' END
  FROM products) WHERE reject_reason IS NOT NULL
