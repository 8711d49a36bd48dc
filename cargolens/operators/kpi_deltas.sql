-- Month-over-month change of lead time, delay rate, on-time rate and shipments (reads clean_orders).
WITH m AS (
  SELECT order_month, count(*) AS shipments, avg(lead_time_days) AS avg_lead_time,
    avg(CASE WHEN lead_time_days > 7 THEN 1.0 ELSE 0.0 END) AS delay_rate
  FROM clean_orders GROUP BY order_month
), l AS (
  SELECT *, 1 - delay_rate AS on_time_rate,
    lag(avg_lead_time) OVER w AS p_lead, lag(delay_rate) OVER w AS p_delay, lag(1 - delay_rate) OVER w AS p_on,
    lag(shipments) OVER w AS p_n
  FROM m WINDOW w AS (ORDER BY order_month))
SELECT order_month, on_time_rate,
  CASE WHEN p_lead IS NULL OR p_lead = 0 THEN NULL ELSE 100 * (avg_lead_time - p_lead) / abs(p_lead) END
    AS avg_lead_time_change_pct,
  CASE WHEN p_delay IS NULL OR p_delay = 0 THEN NULL ELSE 100 * (delay_rate - p_delay) / abs(p_delay) END
    AS delay_rate_change_pct,
  CASE WHEN p_on IS NULL OR p_on = 0 THEN NULL ELSE 100 * (on_time_rate - p_on) / abs(p_on) END
    AS on_time_rate_change_pct,
  CASE WHEN p_n IS NULL OR p_n = 0 THEN NULL ELSE 100.0 * (shipments - p_n) / abs(p_n) END AS shipments_change_pct
FROM l
