-- Distinct factories with resolved coordinates (reads clean_orders).
SELECT DISTINCT factory, factory_lat, factory_lon FROM clean_orders
WHERE factory IS NOT NULL AND factory_lat IS NOT NULL AND factory_lon IS NOT NULL
