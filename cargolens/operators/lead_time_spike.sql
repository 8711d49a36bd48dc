-- Latest month's lead time against the mean of earlier months (reads clean_orders).
WITH m AS (SELECT order_month, avg(lead_time_days) AS a FROM clean_orders GROUP BY order_month),
o AS (SELECT *, row_number() OVER (ORDER BY order_month DESC) AS rev, count(*) OVER () AS n FROM m),
v AS (SELECT max(a) FILTER (WHERE rev = 1) AS latest,
             CASE WHEN max(n) >= 2 THEN avg(a) FILTER (WHERE rev > 1) END AS previous_avg FROM o)
SELECT latest, previous_avg,
  coalesce(previous_avg IS NOT NULL AND previous_avg <> 0 AND latest > 1.1 * previous_avg, false) AS spike,
  CASE WHEN previous_avg IS NOT NULL AND previous_avg <> 0 AND latest > 1.1 * previous_avg
       THEN 100 * (latest - previous_avg) / previous_avg END AS spike_pct
FROM v
