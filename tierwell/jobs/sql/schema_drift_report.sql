WITH files AS (
    SELECT DISTINCT held_in AS table_name, source_file FROM stacked
    UNION SELECT 'trips_text', source_file FROM trips_text
), described AS (
    SELECT table_name, column_name, (ordinal_position - 1)::INT AS column_position,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS source_type,
           CASE WHEN lower(column_name) IN ('vendorid', 'pulocationid', 'dolocationid')
                THEN 'bigint'
                WHEN lower(column_name) = 'payment_type' THEN 'int'
                WHEN lower(column_name) LIKE 'tpep%' THEN 'timestamp_ntz'
                WHEN lower(column_name) = 'store_and_fwd_flag' THEN 'string'
                WHEN lower(column_name) IN (
                    'passenger_count', 'trip_distance', 'ratecodeid', 'fare_amount', 'extra',
                    'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge',
                    'total_amount', 'congestion_surcharge', 'airport_fee')
                THEN 'double' END AS bronze_type
    FROM information_schema.columns WHERE column_name <> 'source_file'
)
SELECT *, CASE WHEN bronze_type IS NULL THEN 'extra' WHEN bronze_type = source_type THEN 'same'
               ELSE 'retyped' END AS status,
       lower(column_name) <> column_name AS renamed
FROM files JOIN described USING (table_name)
WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
