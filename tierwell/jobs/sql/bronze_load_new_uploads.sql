WITH pending AS (
    SELECT file_name[17:23] FROM landing_files
    WHERE regexp_full_match(file_name, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
      AND held_in = 'trips_resent'
      AND uploaded_at > TIMESTAMP '2025-04-01 06:00:00'
      AND uploaded_at <= TIMESTAMP '2025-04-02 06:00:00'
)
SELECT year, month, dat_import, count(*) AS row_count, sum(total_amount) AS amount_sum
FROM (FROM bronze WHERE period NOT IN (FROM pending)
      UNION ALL FROM resent WHERE period IN (FROM pending))
GROUP BY ALL
