SELECT * FROM (SELECT 'CLEAN_CUSTOMERS' AS table_name, customer_id AS key_value, count(*) AS times_appearing
  FROM clean_customers GROUP BY customer_id ORDER BY count(*) DESC, customer_id ASC NULLS LAST LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'CLEAN_PRODUCTS', product_id, count(*) FROM clean_products GROUP BY product_id
  ORDER BY count(*) DESC, product_id ASC NULLS LAST LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'DIM_CUSTOMER_SEGMENTS', customer_id, count(*) FROM dim_customer_segments
  GROUP BY customer_id ORDER BY count(*) DESC, customer_id ASC NULLS LAST LIMIT 10)
