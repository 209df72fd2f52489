SELECT 'monthly_amount' AS metric, printf('%02d', month) AS bucket,
       count(*) AS trip_count, avg(total_amount) AS metric_value
FROM silver GROUP BY ALL
UNION ALL
SELECT 'may_passengers', printf('%02d', num_horas), count(*), avg(passenger_count)
FROM silver WHERE month = 5 GROUP BY ALL
UNION ALL
SELECT 'daypart_revenue', des_periodo, count(*), sum(total_amount)
FROM silver GROUP BY ALL
