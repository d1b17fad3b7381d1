, rates AS (
  SELECT currency_code, rate_date, usd_per_unit FROM exchange_rates
  WHERE currency_code IS NOT NULL AND rate_date IS NOT NULL AND usd_per_unit > 0 AND isfinite(usd_per_unit)
  QUALIFY row_number() OVER (PARTITION BY currency_code, rate_date ORDER BY published_at DESC, usd_per_unit DESC) = 1
)
, usd AS (SELECT s.order_id, s.quantity, s.discount_pct, s.product_category, s.order_date, s.customer_id, s.product_id, s.region, s.currency_code, r.rate_date, r.usd_per_unit,
  (s.quantity * s.unit_price_local * (1 - s.discount_pct))::DOUBLE * r.usd_per_unit AS net_revenue_usd,
  (s.quantity * s.unit_price_local * (1 - s.discount_pct) - s.quantity * s.cost_per_unit_local)::DOUBLE
    * r.usd_per_unit AS gross_profit_usd
FROM clean_sales s ASOF LEFT JOIN rates r ON s.currency_code = r.currency_code AND s.order_date >= r.rate_date
),
banded AS (
  SELECT *, CASE WHEN discount_pct = 0 THEN 'No Discount' WHEN discount_pct <= 0.10 THEN '1-10% Discount'
    WHEN discount_pct <= 0.20 THEN '11-20% Discount' WHEN discount_pct <= 0.30 THEN '21-30% Discount'
    ELSE '30%+ Discount' END AS discount_bucket
  FROM usd WHERE customer_id IS NOT NULL AND product_category IS NOT NULL AND gross_profit_usd IS NOT NULL
),
usual AS (
  SELECT customer_id, product_category, avg(quantity) AS units, avg(gross_profit_usd) AS profit
  FROM banded WHERE discount_bucket = 'No Discount' GROUP BY 1, 2
)
SELECT b.discount_bucket, count(u.units) AS sales_compared, count(*) - count(u.units) AS sales_unmatched,
  avg(b.quantity) FILTER (WHERE u.units IS NOT NULL) AS avg_units, avg(u.units) AS matched_units,
  avg(b.gross_profit_usd) FILTER (WHERE u.units IS NOT NULL) AS avg_profit_usd, avg(u.profit) AS matched_profit_usd
FROM banded b LEFT JOIN usual u USING (customer_id, product_category)
WHERE b.discount_bucket <> 'No Discount' GROUP BY 1
