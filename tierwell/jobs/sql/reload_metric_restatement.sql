WITH sides AS (
    SELECT 'old' AS side, * FROM silver UNION ALL SELECT 'new', * FROM reloaded_silver
), metrics AS (
    SELECT side, 'monthly_amount' AS metric, printf('%02d', month) AS bucket,
           count(*) AS trip_count, avg(total_amount) AS metric_value
    FROM sides GROUP BY ALL
    UNION ALL
    SELECT side, 'may_passengers', printf('%02d', num_horas), count(*), avg(passenger_count)
    FROM sides WHERE month = 5 GROUP BY ALL
    UNION ALL
    SELECT side, 'daypart_revenue', des_periodo, count(*), sum(total_amount)
    FROM sides GROUP BY ALL
)
SELECT metric, bucket,
       coalesce(was.trip_count, 0) AS old_trips, coalesce(now.trip_count, 0) AS new_trips,
       was.metric_value AS old_value, now.metric_value AS new_value
FROM (FROM metrics WHERE side = 'old') AS was
FULL JOIN (FROM metrics WHERE side = 'new') AS now USING (metric, bucket)
