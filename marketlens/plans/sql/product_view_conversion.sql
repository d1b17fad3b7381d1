, viewed AS (
  SELECT *, CAST(timezone('UTC', viewed_at) AS DATE) AS day, row_number() OVER () AS n FROM (
    SELECT DISTINCT * FROM product_views WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
),
ordered AS (
  SELECT customer_id, product_id, order_date, row_number() OVER () AS n FROM clean_sales
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
),
linked AS (
  SELECT v.n AS view, o.n AS sale FROM viewed v JOIN ordered o ON o.customer_id = v.customer_id
    AND o.product_id = v.product_id AND o.order_date BETWEEN v.day AND v.day + 30
),
view_totals AS (
  SELECT product_id, count(*) AS views, count(DISTINCT customer_id) AS viewers,
    count(*) FILTER (WHERE n IN (SELECT view FROM linked)) AS converted_views FROM viewed GROUP BY 1
),
order_totals AS (
  SELECT product_id, count(*) AS orders, count(*) FILTER (WHERE n IN (SELECT sale FROM linked)) AS viewed_orders
  FROM ordered GROUP BY 1
)
SELECT product_id, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers,
  coalesce(converted_views, 0) AS converted_views, coalesce(orders, 0) AS orders, coalesce(viewed_orders, 0) AS viewed_orders,
  converted_views / views * 100 AS conversion_pct
FROM view_totals FULL JOIN order_totals USING (product_id)
