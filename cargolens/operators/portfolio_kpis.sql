-- Headline numbers with revenue at risk summed over routes (reads clean_orders).
WITH r AS (
  SELECT count(*) * avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) * avg(sales) AS revenue_at_risk
  FROM clean_orders GROUP BY route_label, factory, state, region)
SELECT count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
  avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate,
  1 - avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS on_time_rate,
  (SELECT coalesce(sum(revenue_at_risk), 0) FROM r) AS revenue_at_risk
FROM clean_orders
