-- Route by ship-mode counts (reads clean_orders).
SELECT route_label,
  count(*) FILTER (WHERE ship_mode = 'Standard Class') AS standard_class,
  count(*) FILTER (WHERE ship_mode = 'Second Class') AS second_class,
  count(*) FILTER (WHERE ship_mode = 'First Class') AS first_class,
  count(*) FILTER (WHERE ship_mode = 'Same Day') AS same_day,
  count(*) FILTER (WHERE ship_mode NOT IN ('Standard Class', 'Second Class', 'First Class', 'Same Day')) AS other_modes
FROM clean_orders GROUP BY route_label
