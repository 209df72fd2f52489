WITH places AS (
    SELECT period, 'file' AS place FROM resent
    UNION ALL SELECT period, 'bronze' FROM resent WHERE period = '2023-01'
    UNION ALL SELECT period, 'bronze' FROM bronze WHERE period <> '2023-01'
    UNION ALL SELECT period, 'silver' FROM silver
), new_rows AS (
    SELECT * EXCLUDE (dat_import) FROM resent WHERE period <> '2023-01'
    EXCEPT ALL SELECT * EXCLUDE (dat_import) FROM bronze
)
SELECT period[1:4]::INT AS year, period[6:7]::INT AS month,
       count(*) FILTER (place = 'file') AS file_rows,
       count(*) FILTER (place = 'bronze') AS bronze_rows,
       count(*) FILTER (place = 'silver') AS silver_rows,
       CASE WHEN period IN (SELECT period FROM valid WHERE period = '2023-01') THEN 'curate'
            WHEN file_rows = 0 THEN 'find_file'
            WHEN file_rows <> bronze_rows OR period IN (SELECT period FROM new_rows) THEN 'load'
            ELSE 'none' END AS next_step
FROM places GROUP BY period
