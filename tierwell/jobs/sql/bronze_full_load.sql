SELECT * EXCLUDE (period) REPLACE (TIMESTAMPTZ '2025-04-02 06:00:00+00' AS dat_import)
FROM (FROM bronze UNION ALL FROM retyped)
