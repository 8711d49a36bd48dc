-- Per-route summary with dense rank, efficiency score and revenue at risk (reads clean_orders).
WITH r AS (
  SELECT route_label, factory, state, region, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
    quantile_cont(lead_time_days, 0.5) AS median_lead_time, coalesce(stddev_samp(lead_time_days), 0) AS lead_time_std,
    avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate, avg(sales) AS avg_sales,
    avg(cost) AS avg_cost, avg(units) AS avg_units, coalesce(avg(route_distance_km), 0) AS avg_distance_km,
    coalesce(sum(sales), 0) AS total_sales, coalesce(sum(gross_profit), 0) AS total_gross_profit
  FROM clean_orders GROUP BY ALL
), b AS (SELECT min(avg_lead_time) AS mn, max(avg_lead_time) AS mx FROM r)
SELECT route_label, factory, state, region, shipments, avg_lead_time, median_lead_time, lead_time_std, delay_rate,
  avg_sales, avg_cost, avg_units, avg_distance_km, total_sales, total_gross_profit,
  CAST(dense_rank() OVER (ORDER BY avg_lead_time) AS INTEGER) AS route_rank,
  round_even(100 * (1 - CASE WHEN mn = mx THEN 1.0 ELSE (avg_lead_time - mn) / (mx - mn) END), 1) AS efficiency_score,
  CASE WHEN total_sales > 0 THEN total_gross_profit / total_sales ELSE 0 END AS gross_margin,
  delay_rate * avg_sales * shipments AS revenue_at_risk
FROM r, b
