SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY year, month) AS share
FROM (SELECT year, month,
             datediff('month', make_date(year, month, 1), tpep_pickup_datetime)::INT
                 AS month_offset,
             count(*) AS trip_count, round(sum(total_amount), 2) AS revenue
      FROM silver GROUP BY ALL)
