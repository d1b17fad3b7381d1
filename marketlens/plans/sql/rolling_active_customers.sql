, bought AS (
  SELECT DISTINCT region, customer_id, order_date FROM clean_sales
  WHERE customer_id IS NOT NULL AND order_date < DATE '2025-01-01'
),
days AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day),
scopes AS (SELECT DISTINCT 'region' AS scope, region FROM bought UNION ALL SELECT 'total', NULL)
SELECT d.day, s.scope, s.region,
  count(DISTINCT b.customer_id) FILTER (WHERE b.order_date > d.day - 30) AS active_30,
  count(DISTINCT b.customer_id) FILTER (WHERE b.order_date > d.day - 90) AS active_90,
  count(DISTINCT b.customer_id) AS active_365
FROM days d CROSS JOIN scopes s LEFT JOIN bought b ON b.order_date > d.day - 365 AND b.order_date <= d.day
  AND (s.scope = 'total' OR b.region IS NOT DISTINCT FROM s.region)
GROUP BY d.day, s.scope, s.region
