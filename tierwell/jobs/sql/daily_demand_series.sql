WITH days AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(total_amount) AS amount
    FROM silver WHERE in_period GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
        AS pickup_date
    FROM days
), series AS (
    SELECT pickup_date, coalesce(trips, 0) AS trip_count, round(coalesce(amount, 0), 2) AS revenue
    FROM calendar LEFT JOIN days USING (pickup_date)
)
SELECT *, avg(trip_count) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS mean_trips_7d,
       (lag(trip_count, 7) OVER by_day + lag(trip_count, 14) OVER by_day
        + lag(trip_count, 21) OVER by_day + lag(trip_count, 28) OVER by_day) / 4 AS usual_trips,
       coalesce(trip_count NOT BETWEEN 0.5 * usual_trips AND 1.5 * usual_trips, false) AS unusual
FROM series WINDOW by_day AS (ORDER BY pickup_date)
