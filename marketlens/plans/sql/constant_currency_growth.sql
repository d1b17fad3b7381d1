, rates AS (
  SELECT currency_code, rate_date, usd_per_unit FROM exchange_rates
  WHERE currency_code IS NOT NULL AND rate_date IS NOT NULL AND usd_per_unit > 0 AND isfinite(usd_per_unit)
  QUALIFY row_number() OVER (PARTITION BY currency_code, rate_date ORDER BY published_at DESC, usd_per_unit DESC) = 1
),
mean_rates AS (
  SELECT currency_code, year(rate_date) AS rate_year, avg(usd_per_unit) AS mean_rate FROM rates GROUP BY ALL
),
converted AS (
  SELECT s.region, s.currency_code, CAST(year(s.order_date) AS INT) AS order_year,
    (s.quantity * s.unit_price_local * (1 - s.discount_pct))::DOUBLE AS local, local * r.usd_per_unit AS usd
  FROM clean_sales s ASOF JOIN rates r ON s.currency_code = r.currency_code AND s.order_date >= r.rate_date
),
yearly AS (
  SELECT region, order_year, sum(usd) AS net_revenue_usd, sum(local * mean_rate) AS constant_revenue_usd
  FROM converted c LEFT JOIN mean_rates m ON c.currency_code = m.currency_code AND c.order_year = m.rate_year + 1
  WHERE usd IS NOT NULL GROUP BY region, order_year
)
SELECT y.region, y.order_year, y.net_revenue_usd, y.constant_revenue_usd,
  CASE WHEN p.net_revenue_usd > 0 THEN (y.net_revenue_usd / p.net_revenue_usd - 1) * 100 END AS reported_growth_pct,
  CASE WHEN p.net_revenue_usd > 0 THEN (y.constant_revenue_usd / p.net_revenue_usd - 1) * 100 END AS constant_growth_pct
FROM yearly y LEFT JOIN yearly p ON y.region IS NOT DISTINCT FROM p.region AND y.order_year = p.order_year + 1
