WITH sides AS (
    SELECT make_date(year, month, 1) AS start, total_amount, true AS is_new FROM silver
    UNION ALL
    SELECT make_date(year, month, 1) + INTERVAL 1 MONTH, total_amount, false FROM silver
), shares AS (
    SELECT start, count(*) FILTER (is_new) OVER whole AS trip_count,
           count(*) FILTER (NOT is_new) OVER whole AS previous_trips,
           count(*) FILTER (is_new) OVER so_far / trip_count
               - count(*) FILTER (NOT is_new) OVER so_far / previous_trips AS difference
    FROM sides
    WINDOW whole AS (PARTITION BY start), so_far AS (PARTITION BY start ORDER BY total_amount)
)
SELECT year(start)::INT AS year, month(start)::INT AS month, trip_count, previous_trips,
       max(abs(difference)) AS ks_distance
FROM shares WHERE trip_count > 0 AND previous_trips > 0 GROUP BY ALL
