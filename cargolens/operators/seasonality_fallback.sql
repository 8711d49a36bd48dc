-- Monthly lead time split into a trailing three-month trend and the remainder (reads clean_orders).
WITH m AS (SELECT order_month, avg(lead_time_days) AS observed FROM clean_orders GROUP BY order_month),
t AS (SELECT *, avg(observed) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trend FROM m)
SELECT order_month, observed, trend, observed - trend AS seasonal, 0.0 AS residual FROM t
