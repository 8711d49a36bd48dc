-- Region bottleneck scores and revenue at risk (reads clean_orders).
WITH r AS (
  SELECT region, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
    avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate, coalesce(sum(sales), 0) AS total_sales
  FROM clean_orders WHERE region IS NOT NULL GROUP BY region
), b AS (
  SELECT min(avg_lead_time) AS l0, max(avg_lead_time) AS l1, min(shipments) AS n0, max(shipments) AS n1,
    min(delay_rate) AS d0, max(delay_rate) AS d1 FROM r)
SELECT region, shipments, avg_lead_time, delay_rate, total_sales,
  100 * (0.5 * CASE WHEN l0 = l1 THEN 1.0 ELSE (avg_lead_time - l0) / (l1 - l0) END
       + 0.3 * CASE WHEN n0 = n1 THEN 1.0 ELSE (shipments - n0) / (n1 - n0) END
       + 0.2 * CASE WHEN d0 = d1 THEN 1.0 ELSE (delay_rate - d0) / (d1 - d0) END) AS bottleneck_score,
  delay_rate * total_sales / greatest(shipments, 1) * shipments AS revenue_at_risk
FROM r, b
