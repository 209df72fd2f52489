SELECT year, month, num_horas, count(*) AS trip_count, sum(passenger_count)::BIGINT AS passengers,
       round(sum(total_amount), 2) AS revenue
FROM reloaded_silver GROUP BY ALL
