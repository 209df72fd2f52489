WITH week AS (SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour FROM range(168))
SELECT weekday, hour AS num_horas, count(total_amount) AS trip_count,
       count(*) FILTER (passenger_count = 1) AS solo_trips,
       count(*) FILTER (passenger_count >= 2) AS group_trips,
       avg(passenger_count) AS mean_passengers, avg(total_amount) AS mean_amount
FROM week LEFT JOIN silver ON isodow(tpep_pickup_datetime) = weekday AND silver.num_horas = hour
GROUP BY weekday, hour
