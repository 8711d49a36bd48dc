-- Sorted distinct states served in each region (reads clean_orders).
SELECT region, list_sort(list(DISTINCT state)) AS states FROM clean_orders WHERE region IS NOT NULL GROUP BY region
