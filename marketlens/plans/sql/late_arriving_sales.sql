SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS total_rows,
  count(*) FILTER (WHERE lateness_days > 7) AS late_rows,
  round(CAST(CAST(((CAST(count(*) FILTER (WHERE lateness_days > 7) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS late_pct,
  max(lateness_days) AS max_lateness_days, quantile_cont(lateness_days, 0.95) AS p95_lateness_days
FROM (SELECT order_date, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - order_date AS INT) AS lateness_days
      FROM staged_sales WHERE order_date IS NOT NULL) GROUP BY 1
