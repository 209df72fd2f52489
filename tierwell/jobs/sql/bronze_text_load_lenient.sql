WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM trips_text
    WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
), cells AS (
    SELECT id, lower(name) AS name, trim(text, ' ') AS text
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (id, source_file, store_and_fwd_flag))
          INTO NAME name VALUE text)
    WHERE trim(text, ' ') <> ''
), checked AS (
    SELECT cells.*, ordinal_position, coalesce(CASE
        WHEN name LIKE 'tpep%' THEN
            regexp_full_match(text, '[0-9]{4}(-[0-9]{2}){2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
            AND try_cast(text AS TIMESTAMP) >= TIMESTAMP '0001-01-01'
        WHEN name = 'payment_type' THEN
            regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INT) IS NOT NULL
        WHEN name IN ('vendorid', 'pulocationid', 'dolocationid') THEN
            regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)) END, false) AS readable
    FROM cells JOIN information_schema.columns
      ON table_name = 'trips_text' AND lower(column_name) = name
), records AS (
    SELECT id, map_from_entries(list((name, text)) FILTER (readable)) AS good,
           string_agg(name, ',' ORDER BY ordinal_position) FILTER (NOT readable) AS bad
    FROM checked GROUP BY id
)
SELECT good['vendorid']::BIGINT AS vendorid,
       good['tpep_pickup_datetime']::TIMESTAMP AS tpep_pickup_datetime,
       good['tpep_dropoff_datetime']::TIMESTAMP AS tpep_dropoff_datetime,
       good['passenger_count']::DOUBLE AS passenger_count,
       good['trip_distance']::DOUBLE AS trip_distance,
       good['ratecodeid']::DOUBLE AS ratecodeid,
       store_and_fwd_flag,
       good['pulocationid']::BIGINT AS pulocationid,
       good['dolocationid']::BIGINT AS dolocationid,
       good['payment_type']::INT AS payment_type,
       good['fare_amount']::DOUBLE AS fare_amount,
       good['extra']::DOUBLE AS extra,
       good['mta_tax']::DOUBLE AS mta_tax,
       good['tip_amount']::DOUBLE AS tip_amount,
       good['tolls_amount']::DOUBLE AS tolls_amount,
       good['improvement_surcharge']::DOUBLE AS improvement_surcharge,
       good['total_amount']::DOUBLE AS total_amount,
       good['congestion_surcharge']::DOUBLE AS congestion_surcharge,
       good['airport_fee']::DOUBLE AS airport_fee,
       source_file[17:20] AS year, source_file[22:23] AS month,
       TIMESTAMPTZ '2025-04-01 06:00:00+00' AS dat_import, coalesce(bad, '') AS bad_columns
FROM texts LEFT JOIN records USING (id)
