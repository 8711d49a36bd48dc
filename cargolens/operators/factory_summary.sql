-- Per-factory performance with states served and a weighted score (reads clean_orders).
WITH f AS (
  SELECT factory, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
    avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate, coalesce(sum(sales), 0) AS total_sales,
    coalesce(sum(gross_profit), 0) AS total_gross_profit, avg(cost) AS avg_cost,
    count(DISTINCT state) AS states_served
  FROM clean_orders GROUP BY factory
), b AS (
  SELECT min(avg_lead_time) AS l0, max(avg_lead_time) AS l1, min(delay_rate) AS d0, max(delay_rate) AS d1,
    min(states_served) AS s0, max(states_served) AS s1 FROM f)
SELECT factory, shipments, avg_lead_time, delay_rate, total_sales, total_gross_profit, avg_cost, states_served,
  round_even(100 * (0.5 * (1 - CASE WHEN l0 = l1 THEN 1.0 ELSE (avg_lead_time - l0) / (l1 - l0) END)
                    + 0.3 * (1 - CASE WHEN d0 = d1 THEN 1.0 ELSE (delay_rate - d0) / (d1 - d0) END)
                    + 0.2 * CASE WHEN s0 = s1 THEN 1.0 ELSE (states_served - s0) / (s1 - s0) END), 1)
    AS performance_score
FROM f, b
