, kept AS (
  SELECT c.order_id, c.order_date, CAST(timezone('UTC', c.loaded_at) AS DATE) AS landed_date, min(trim(o.order_date, ' ')) AS written
  FROM clean_sales c JOIN sales_orders o ON o.order_id IS NOT DISTINCT FROM c.order_id AND o.loaded_at = c.loaded_at
    AND o.source_file = c.source_file AND o.quantity = c.quantity AND o.customer_id IS NOT DISTINCT FROM c.customer_id
    AND o.product_id IS NOT DISTINCT FROM c.product_id
  GROUP BY ALL
),
split AS (
  SELECT *, regexp_full_match(written, '[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}') AS year_first,
    regexp_full_match(written, '[0-9]{1,2}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{4}') AS year_last,
    string_split(replace(written, '/', '-'), '-') AS p FROM kept
),
readings AS (
  SELECT order_id, order_date, landed_date, unnest([
    CASE WHEN year_first THEN TRY_CAST(p[1] || '-' || lpad(p[2], 2, '0') || '-' || lpad(p[3], 2, '0') AS DATE) END,
    CASE WHEN year_last THEN TRY_CAST(p[3] || '-' || lpad(p[2], 2, '0') || '-' || lpad(p[1], 2, '0') AS DATE) END,
    CASE WHEN year_last THEN TRY_CAST(p[3] || '-' || lpad(p[1], 2, '0') || '-' || lpad(p[2], 2, '0') AS DATE) END]) AS reading
  FROM split
)
SELECT order_id, order_date, landed_date, max(reading) FILTER (WHERE reading <= landed_date) AS repaired_date
FROM readings GROUP BY 1, 2, 3
