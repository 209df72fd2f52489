SELECT pulocationid, dolocationid, des_periodo, count(*) AS trip_count,
       list_sort(list(floor(duration)::BIGINT))[ceil(0.5 * count(*))::BIGINT] AS median_seconds,
       list_sort(list(floor(duration)::BIGINT))[ceil(0.9 * count(*))::BIGINT] AS p90_seconds
FROM silver WHERE duration >= 1 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL
