-- Lead-time z-scores with Critical / Watch / Normal labels (reads clean_orders).
WITH s AS (SELECT avg(lead_time_days) AS m, greatest(coalesce(stddev_samp(lead_time_days), 1), 1) AS sd
           FROM clean_orders)
SELECT order_id, route_label, ship_mode, lead_time_days, (lead_time_days - m) / sd AS lead_time_zscore,
  CASE WHEN (lead_time_days - m) / sd >= 2.0 THEN 'Critical' WHEN (lead_time_days - m) / sd >= 1.25 THEN 'Watch'
       ELSE 'Normal' END AS severity
FROM clean_orders, s
