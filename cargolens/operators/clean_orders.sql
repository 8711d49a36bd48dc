-- Cleaned shipments: normalised text, parsed dates, lead time, first row per order id, geo lookups.
WITH norm AS (
  SELECT row_id, order_id, customer_id, units, sales, cost, gross_profit,
    trim(regexp_replace(factory, '[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS factory,
    trim(regexp_replace(product_name, '[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS product_name,
    upper(trim(regexp_replace(state, '[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'))) AS state,
    list_transform([city, region, ship_mode, country_region],
      lambda x: array_to_string(list_transform(
             regexp_extract_all(lower(trim(regexp_replace(x, '[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'))),
                                '[^\p{L}]+\p{L}*|\p{L}+'),
             lambda t: regexp_extract(t, '^[^\p{L}]*') || upper(regexp_extract(t, '^[^\p{L}]*(\p{L}?)', 1))
                  || regexp_replace(t, '^[^\p{L}]*\p{L}?', '')), '')) AS titled,
    coalesce(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_date, '%Y-%m-%d'),
             try_strptime(order_date, '%m/%d/%Y')) AS order_ts,
    coalesce(try_strptime(ship_date, '%Y-%m-%d %H:%M:%S'), try_strptime(ship_date, '%Y-%m-%d'),
             try_strptime(ship_date, '%m/%d/%Y')) AS ship_ts,
    city IS NULL AS city_null, region IS NULL AS region_null, ship_mode IS NULL AS mode_null,
    country_region IS NULL AS country_null
  FROM shipment_orders
), typed AS (
  SELECT *, CASE WHEN city_null THEN NULL ELSE titled[1] END AS city_t,
    CASE WHEN region_null THEN NULL ELSE titled[2] END AS region_t,
    CASE WHEN mode_null THEN NULL ELSE titled[3] END AS ship_mode_t,
    CASE WHEN country_null THEN NULL ELSE titled[4] END AS country_t,
    CAST(floor((epoch_us(ship_ts) - epoch_us(order_ts)) / 86400000000.0) AS BIGINT) AS lead_time_days
  FROM norm
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY row_id) AS rn
  FROM typed
  WHERE order_id IS NOT NULL AND order_ts IS NOT NULL AND ship_ts IS NOT NULL AND state IS NOT NULL
    AND region_t IS NOT NULL AND ship_mode_t IS NOT NULL AND factory IS NOT NULL AND units IS NOT NULL
    AND lead_time_days >= 0
), sites AS (
  SELECT factory, arg_max(latitude, site_id) AS factory_lat, arg_max(longitude, site_id) AS factory_lon
  FROM factory_sites GROUP BY factory
)
SELECT k.order_id, k.row_id, k.order_ts AS order_date, k.ship_ts AS ship_date, k.ship_mode_t AS ship_mode,
  k.customer_id, k.city_t AS city, k.state, k.region_t AS region, k.country_t AS country_region,
  k.product_name, k.factory, k.units, k.sales, k.cost, k.gross_profit, k.lead_time_days,
  k.factory || ' -> ' || k.state AS route_label, CAST(date_trunc('month', k.order_ts) AS DATE) AS order_month,
  g.state_code, g.country AS destination_country, g.latitude AS dest_lat, g.longitude AS dest_lon,
  s.factory_lat, s.factory_lon,
  CASE WHEN s.factory_lat IS NOT NULL AND s.factory_lon IS NOT NULL AND g.latitude IS NOT NULL
            AND g.longitude IS NOT NULL
       THEN 2 * 6371.0 * asin(sqrt(pow(sin(radians(g.latitude - s.factory_lat) / 2), 2)
            + cos(radians(s.factory_lat)) * cos(radians(g.latitude))
              * pow(sin(radians(g.longitude - s.factory_lon) / 2), 2))) END AS route_distance_km
FROM kept k LEFT JOIN state_geo g ON g.state = k.state LEFT JOIN sites s ON s.factory = k.factory
WHERE k.rn = 1
