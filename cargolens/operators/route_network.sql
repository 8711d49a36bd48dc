-- Factory-to-state edges with coordinates, volume and lead time (reads clean_orders).
SELECT factory, state, factory_lat, factory_lon, dest_lat, dest_lon, destination_country, count(*) AS shipments,
  avg(lead_time_days) AS avg_lead_time
FROM clean_orders
WHERE factory IS NOT NULL AND state IS NOT NULL AND factory_lat IS NOT NULL AND factory_lon IS NOT NULL
  AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL AND destination_country IS NOT NULL
GROUP BY ALL
