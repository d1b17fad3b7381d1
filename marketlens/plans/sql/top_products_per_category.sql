SELECT product_category, product_id, product_name, round(net, 2)::DOUBLE AS net_revenue, total_units,
  category_rank FROM (
  SELECT product_category, product_id, max(product_name) AS product_name, sum(net) AS net,
    sum(quantity)::BIGINT AS total_units,
    CAST(rank() OVER (PARTITION BY product_category ORDER BY sum(net) DESC) AS INT) AS category_rank
  FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_category, product_id HAVING sum(net) IS NOT NULL)
WHERE category_rank <= 5
