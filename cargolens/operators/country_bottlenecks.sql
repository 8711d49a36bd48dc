-- Bottleneck scores of the states of Brevania, rewarding factory coverage (reads clean_orders).
WITH s AS (
  SELECT state, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
    avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate, count(DISTINCT factory) AS factory_coverage
  FROM clean_orders WHERE destination_country = 'Brevania' GROUP BY state
), b AS (
  SELECT min(avg_lead_time) AS l0, max(avg_lead_time) AS l1, min(shipments) AS n0, max(shipments) AS n1,
    min(delay_rate) AS d0, max(delay_rate) AS d1, min(factory_coverage) AS c0, max(factory_coverage) AS c1 FROM s)
SELECT state, shipments, avg_lead_time, delay_rate, factory_coverage,
  100 * (0.5 * CASE WHEN l0 = l1 THEN 1.0 ELSE (avg_lead_time - l0) / (l1 - l0) END
       + 0.25 * CASE WHEN n0 = n1 THEN 1.0 ELSE (shipments - n0) / (n1 - n0) END
       + 0.15 * CASE WHEN d0 = d1 THEN 1.0 ELSE (delay_rate - d0) / (d1 - d0) END)
  + 10 * (1 - CASE WHEN c0 = c1 THEN 1.0 ELSE (factory_coverage - c0) / (c1 - c0) END) AS bottleneck_score
FROM s, b
