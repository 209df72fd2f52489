WITH checked AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, total_amount, period,
           pickup_date + 3 < max(make_date(year, month, 1)) OVER () - 1 AS closed,
           pickup_date + 3 < make_date(year, month, 1) - 1 AS late
    FROM silver
)
SELECT pickup_date, closed, count(*) FILTER (NOT late) AS trip_count,
       round(sum(if(late, 0, total_amount)), 2) AS revenue, count(*) FILTER (late) AS late_trips,
       round(sum(if(late, total_amount, 0)), 2) AS late_revenue,
       string_agg(DISTINCT period, ',' ORDER BY period) FILTER (late) AS reload_periods
FROM checked GROUP BY pickup_date, closed
