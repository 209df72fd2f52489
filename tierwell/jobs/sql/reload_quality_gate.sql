WITH files AS (
    SELECT year::INT AS year, month::INT AS month,
           (SELECT count(*) FROM bronze WHERE period = file.period) AS old_rows, new_rows,
           (SELECT count(*) FROM valid
            WHERE period = file.period AND held_in = 'trips_resent') AS valid_rows,
           (SELECT count(*) FROM silver WHERE period = file.period) AS old_valid_rows
    FROM (SELECT period, year, month, count(*) AS new_rows FROM resent GROUP BY ALL) AS file
)
SELECT * EXCLUDE (old_valid_rows),
       if(valid_rows >= 0.85 * new_rows AND new_rows >= 0.8 * old_rows,
          'published', 'held') AS decision,
       if(decision = 'published', valid_rows, old_valid_rows) AS silver_rows
FROM files
