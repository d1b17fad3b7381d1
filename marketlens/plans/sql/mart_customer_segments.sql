SELECT customer_segment, count(DISTINCT customer_id) AS total_customers,
  round(CAST(CAST((avg(age)) AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS avg_age, round(CAST(CAST((avg(tenure_months)) AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS avg_tenure_months,
  round(CAST(CAST((avg(total_orders)) AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS avg_orders_per_customer, round(CAST(CAST((avg(categories_purchased)) AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS avg_categories_purchased,
  round(sum(clv_exact), 2)::DOUBLE AS total_clv, round(avg(clv_exact), 2)::DOUBLE AS avg_clv_per_customer,
  round(CAST(CAST((avg(avg_order_value)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_order_value, round(sum(CAST(total_profit AS DECIMAL(30, 4))), 2)::DOUBLE AS total_profit,
  round(CAST(CAST((avg(avg_profit_per_order)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_profit_per_order,
  round(CAST(CAST((avg(days_since_last_order)) AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS avg_days_since_last_order,
  round(CAST(CAST(((CAST(sum(clv_exact) AS DOUBLE) / NULLIF(CAST(sum(sum(clv_exact)) OVER () AS DOUBLE), 0) * 100)) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS clv_contribution_pct,
  min(mc) AS most_common_channel, min(mp) AS most_common_payment,
  TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM (SELECT d.*, (SELECT x.preferred_channel FROM dim_customer_segments x WHERE x.customer_segment IS NOT DISTINCT FROM d.customer_segment AND x.preferred_channel IS NOT NULL
    GROUP BY x.preferred_channel ORDER BY count(*) DESC, x.preferred_channel ASC LIMIT 1) AS mc, (SELECT x.preferred_payment FROM dim_customer_segments x WHERE x.customer_segment IS NOT DISTINCT FROM d.customer_segment AND x.preferred_payment IS NOT NULL
    GROUP BY x.preferred_payment ORDER BY count(*) DESC, x.preferred_payment ASC LIMIT 1) AS mp FROM dim_customer_segments d) d
GROUP BY customer_segment
