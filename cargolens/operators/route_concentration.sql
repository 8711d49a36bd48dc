-- Route shipment shares, cumulative share, factory share and concentration label (reads clean_orders).
WITH r AS (SELECT route_label, factory, count(*) AS shipments FROM clean_orders
           GROUP BY route_label, factory, state, region),
t AS (SELECT greatest(sum(shipments), 1) AS total FROM r),
f AS (SELECT factory, sum(shipments) AS fs FROM r GROUP BY factory)
SELECT route_label, r.factory, shipments, shipments / total AS shipment_share,
  sum(shipments) OVER (ORDER BY shipments DESC, route_label ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / total
    AS cumulative_share,
  fs / total AS dominant_factory_share,
  CASE WHEN fs / total > 0.40 THEN 'High' WHEN fs / total > 0.25 THEN 'Watch' ELSE 'Balanced' END
    AS concentration_risk
FROM r, t, f WHERE f.factory = r.factory
