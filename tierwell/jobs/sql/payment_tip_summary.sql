SELECT year, month, payment_type, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS trip_share,
       round(sum(total_amount), 2) AS revenue,
       sum(tip_amount) FILTER (fare_amount > 0)
           / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_rate
FROM silver GROUP BY year, month, payment_type
