-- Shipments per mapped destination (reads clean_orders).
SELECT state, destination_country, dest_lat, dest_lon, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
  avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate
FROM clean_orders
WHERE state IS NOT NULL AND destination_country IS NOT NULL AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL
GROUP BY ALL
