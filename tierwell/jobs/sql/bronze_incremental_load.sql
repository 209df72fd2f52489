SELECT * EXCLUDE (period) FROM bronze WHERE period NOT IN ('2023-01', '2023-05', '2023-06')
UNION ALL
SELECT * EXCLUDE (period) FROM resent WHERE period IN ('2023-01', '2023-05', '2023-06')
