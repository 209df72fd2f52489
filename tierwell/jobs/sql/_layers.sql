-- The rows of all monthly files, and the layers before and after the routine reload.
WITH stacked AS NOT MATERIALIZED (
    SELECT 'trips' AS held_in, * FROM trips
    UNION ALL BY NAME SELECT 'trips_resent' AS held_in, * FROM trips_resent
    UNION ALL BY NAME SELECT 'trips_retyped' AS held_in, * FROM trips_retyped
    UNION ALL BY NAME SELECT 'trips_extended' AS held_in, * FROM trips_extended
), delivered AS NOT MATERIALIZED (
    SELECT vendorid::BIGINT AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
           passenger_count::DOUBLE AS passenger_count, trip_distance,
           ratecodeid::DOUBLE AS ratecodeid, store_and_fwd_flag,
           pulocationid::BIGINT AS pulocationid, dolocationid::BIGINT AS dolocationid,
           payment_type::INT AS payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           airport_fee::DOUBLE AS airport_fee, cbd_congestion_fee::DOUBLE AS cbd_congestion_fee,
           source_file[17:20] AS year, source_file[22:23] AS month,
           if(held_in = 'trips_resent', TIMESTAMPTZ '2025-04-02 06:00:00+00',
              TIMESTAMPTZ '2025-04-01 06:00:00+00') AS dat_import,
           source_file[17:23] AS period, held_in
    FROM stacked
    WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
), bronze AS NOT MATERIALIZED (
    SELECT * EXCLUDE (cbd_congestion_fee, held_in) FROM delivered WHERE held_in = 'trips'
), resent AS NOT MATERIALIZED (
    SELECT * EXCLUDE (cbd_congestion_fee, held_in) FROM delivered WHERE held_in = 'trips_resent'
), retyped AS NOT MATERIALIZED (
    SELECT * EXCLUDE (cbd_congestion_fee, held_in) FROM delivered WHERE held_in = 'trips_retyped'
), valid AS NOT MATERIALIZED (
    SELECT * REPLACE (trunc(passenger_count)::INT AS passenger_count,
                      year::INT AS year, month::INT AS month),
           hour(tpep_pickup_datetime)::INT AS num_horas,
           CASE WHEN num_horas < 12 THEN 'AM' ELSE 'PM' END AS des_am_pm,
           CASE WHEN num_horas < 6 THEN 'Madrugada' WHEN num_horas < 12 THEN 'Manhã'
                WHEN num_horas < 18 THEN 'Tarde' ELSE 'Noite' END AS des_periodo,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration,
           strftime(tpep_pickup_datetime, '%Y-%m') = period AS in_period
    FROM delivered
    WHERE total_amount IS NOT NULL AND passenger_count >= 1
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
), silver AS NOT MATERIALIZED (
    SELECT * FROM valid WHERE held_in = 'trips'
), reloaded_silver AS NOT MATERIALIZED (
    SELECT * FROM valid
    WHERE held_in = if(period IN ('2023-01', '2023-05', '2023-06'), 'trips_resent', 'trips')
)
