WITH held AS (
    SELECT held_in, source_file FROM stacked
    UNION ALL SELECT 'trips_text', source_file FROM trips_text
)
SELECT upload_id, file_name,
       if(regexp_full_match(file_name, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet'),
          file_name[17:23], NULL) AS period,
       CASE WHEN period IS NULL THEN 'ignored'
            WHEN row_number() OVER newest_first = 1 THEN 'current'
            ELSE 'superseded' END AS status,
       (SELECT count(*) FROM held
        WHERE held.held_in = upload.held_in AND source_file = file_name) AS row_count
FROM landing_files AS upload
WINDOW newest_first AS (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC)
