-- Service-level compliance per route, factory and ship mode (reads clean_orders).
WITH t AS (SELECT *, CASE ship_mode WHEN 'Same Day' THEN 1 WHEN 'First Class' THEN 3 WHEN 'Second Class' THEN 5
                       ELSE 7 END AS target FROM clean_orders)
SELECT route_label, factory, ship_mode, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
  avg(target) AS sla_target, avg(CASE WHEN lead_time_days <= target THEN 1.0 ELSE 0.0 END) AS sla_compliance
FROM t GROUP BY route_label, factory, ship_mode
