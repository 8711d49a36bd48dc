-- Per-state summary; states without a code are left out (reads clean_orders).
SELECT state, state_code, region, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
  avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate,
  coalesce(sum(sales), 0) AS total_sales, coalesce(sum(gross_profit), 0) AS total_gross_profit,
  avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) * coalesce(sum(sales), 0) / greatest(count(*), 1) * count(*)
    AS revenue_at_risk
FROM clean_orders WHERE state_code IS NOT NULL GROUP BY state, state_code, region
