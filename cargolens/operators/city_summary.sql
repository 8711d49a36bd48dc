-- Per-city summary over all states (reads clean_orders).
SELECT city, state, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
  avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate, coalesce(sum(sales), 0) AS total_sales
FROM clean_orders WHERE city IS NOT NULL GROUP BY city, state
