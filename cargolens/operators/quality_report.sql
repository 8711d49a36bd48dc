-- Counts of what cleaning removed or flagged (reads shipment_orders and clean_orders).
WITH p AS (
  SELECT order_id,
    coalesce(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_date, '%Y-%m-%d'),
             try_strptime(order_date, '%m/%d/%Y')) AS o,
    coalesce(try_strptime(ship_date, '%Y-%m-%d %H:%M:%S'), try_strptime(ship_date, '%Y-%m-%d'),
             try_strptime(ship_date, '%m/%d/%Y')) AS s
  FROM shipment_orders)
SELECT count(*) AS raw_rows, count(*) - (SELECT count(*) FROM clean_orders) AS removed_rows,
  count(*) FILTER (WHERE o IS NULL) + count(*) FILTER (WHERE s IS NULL) AS missing_dates,
  count(*) FILTER (WHERE floor((epoch_us(s) - epoch_us(o)) / 86400000000.0) < 0) AS negative_lead_times,
  (SELECT count(*) FROM clean_orders WHERE lead_time_days > 60) AS lead_time_over_60_days,
  count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS duplicate_orders_removed
FROM p
