SELECT 'CUSTOMERS' AS table_name, k.customer_id AS key_value, k.n AS key_rows,
  COALESCE(s.n, 0) AS sales_rows, COALESCE(s.n, 0) * (k.n - 1) AS extra_fact_rows
FROM (SELECT customer_id, count(*) AS n FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) k
LEFT JOIN (SELECT customer_id, count(*) AS n FROM clean_sales GROUP BY 1) s ON k.customer_id = s.customer_id
UNION ALL
SELECT 'PRODUCTS', k.product_id, k.n, COALESCE(s.n, 0), COALESCE(s.n, 0) * (k.n - 1)
FROM (SELECT product_id, count(*) AS n FROM clean_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) k
LEFT JOIN (SELECT product_id, count(*) AS n FROM clean_sales GROUP BY 1) s ON k.product_id = s.product_id
