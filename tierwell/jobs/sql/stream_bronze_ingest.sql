SELECT * EXCLUDE (period) FROM (FROM bronze UNION ALL FROM retyped)
