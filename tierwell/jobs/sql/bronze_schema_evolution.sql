SELECT year, month,
       CASE held_in WHEN 'trips' THEN dat_import
            WHEN 'trips_extended' THEN TIMESTAMPTZ '2025-04-02 06:00:00+00'
            ELSE TIMESTAMPTZ '2025-04-03 06:00:00+00' END AS dat_import,
       count(*) AS row_count, sum(total_amount) AS amount_sum,
       count(cbd_congestion_fee) AS fee_rows, sum(cbd_congestion_fee) AS fee_sum
FROM delivered WHERE held_in <> 'trips_resent'
GROUP BY 1, 2, 3
