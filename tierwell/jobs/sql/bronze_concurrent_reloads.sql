WITH earlier AS (
    FROM bronze WHERE period NOT IN ('2023-01', '2023-05')
    UNION ALL FROM resent WHERE period IN ('2023-01', '2023-05')
), later_files AS (
    SELECT * REPLACE (TIMESTAMPTZ '2025-04-03 06:00:00+00' AS dat_import)
    FROM resent WHERE period IN ('2023-03', '2023-05', '2023-06')
), both_loads AS (
    FROM earlier WHERE period NOT IN ('2023-03', '2023-05', '2023-06') UNION ALL FROM later_files
), later_alone AS (
    FROM bronze WHERE period NOT IN ('2023-03', '2023-05', '2023-06') UNION ALL FROM later_files
)
SELECT stage, year, month, dat_import, count(*) AS row_count, sum(total_amount) AS amount_sum
FROM (SELECT 'while_loading' AS stage, * FROM bronze
      UNION ALL SELECT 'after_later_load', * FROM later_alone
      UNION ALL SELECT 'after_both_loads', * FROM both_loads)
GROUP BY ALL
