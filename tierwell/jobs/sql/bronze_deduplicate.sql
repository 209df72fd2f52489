SELECT * EXCLUDE (earliest, copies), earliest[1:4] AS year, earliest[6:7] AS month, copies
FROM (SELECT * EXCLUDE (year, month, dat_import, period),
             min(period) AS earliest, count(*) AS copies
      FROM bronze GROUP BY ALL)
