-- Revenue recoverable per route if delays were cut by 10 % or 25 % (reads clean_orders).
WITH r AS (
  SELECT route_label, factory, state, region, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
    avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate, avg(sales) AS avg_sales
  FROM clean_orders GROUP BY route_label, factory, state, region)
SELECT route_label, factory, state, region, shipments, avg_lead_time, delay_rate,
  delay_rate * avg_sales * shipments AS revenue_at_risk,
  0.10 * delay_rate * avg_sales * shipments AS recovered_revenue_10pct,
  0.25 * delay_rate * avg_sales * shipments AS recovered_revenue_25pct
FROM r
