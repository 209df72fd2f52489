WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (dat_import, period))::VARCHAR
    FROM (FROM bronze UNION ALL FROM retyped)
), cells AS (
    SELECT year::INT AS year, month::INT AS month, column_name, text,
           if(column_name LIKE 'tpep%', try_cast(text AS TIMESTAMP), NULL) AS time,
           if(column_name = 'store_and_fwd_flag', NULL, try_cast(text AS DOUBLE)) AS number
    FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (year, month))))
)
SELECT year, month, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT if(number = 0, '0', text)) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number,
       min(time) AS min_time, max(time) AS max_time
FROM cells GROUP BY ALL
