-- Per-ship-mode performance and money summary (reads clean_orders).
SELECT ship_mode, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
  quantile_cont(lead_time_days, 0.5) AS median_lead_time,
  avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate, avg(cost) AS avg_cost,
  avg(sales) AS avg_sales, coalesce(sum(gross_profit), 0) AS total_gross_profit
FROM clean_orders WHERE ship_mode IS NOT NULL GROUP BY ship_mode
