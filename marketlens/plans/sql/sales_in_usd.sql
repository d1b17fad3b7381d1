, rates AS (
  SELECT currency_code, rate_date, usd_per_unit FROM exchange_rates
  WHERE currency_code IS NOT NULL AND rate_date IS NOT NULL AND usd_per_unit > 0 AND isfinite(usd_per_unit)
  QUALIFY row_number() OVER (PARTITION BY currency_code, rate_date ORDER BY published_at DESC, usd_per_unit DESC) = 1
)
SELECT s.order_id, s.order_date, s.customer_id, s.product_id, s.region, s.currency_code, r.rate_date, r.usd_per_unit,
  (s.quantity * s.unit_price_local * (1 - s.discount_pct))::DOUBLE * r.usd_per_unit AS net_revenue_usd,
  (s.quantity * s.unit_price_local * (1 - s.discount_pct) - s.quantity * s.cost_per_unit_local)::DOUBLE
    * r.usd_per_unit AS gross_profit_usd
FROM clean_sales s ASOF LEFT JOIN rates r ON s.currency_code = r.currency_code AND s.order_date >= r.rate_date
