-- Comparison summaries by region, factory and ship mode in one table (reads clean_orders).
SELECT 'region' AS dimension, region AS value, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
  avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate, avg(sales) AS avg_sales,
  coalesce(sum(sales), 0) AS total_sales
FROM clean_orders WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'factory', factory, count(*), avg(lead_time_days), avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END),
  avg(sales), coalesce(sum(sales), 0)
FROM clean_orders WHERE factory IS NOT NULL GROUP BY factory
UNION ALL
SELECT 'ship_mode', ship_mode, count(*), avg(lead_time_days), avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END),
  avg(sales), coalesce(sum(sales), 0)
FROM clean_orders WHERE ship_mode IS NOT NULL GROUP BY ship_mode
