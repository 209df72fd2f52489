WITH checked AS (
    SELECT year::INT AS year, month::INT AS month,
           concat_ws(',', if(total_amount IS NULL, 'null_amount', NULL),
                     if(passenger_count >= 1, NULL, 'no_passengers'),
                     if(tpep_pickup_datetime IS NULL, 'null_pickup', NULL),
                     if(tpep_dropoff_datetime IS NULL, 'null_dropoff', NULL)) AS reasons,
           if(isfinite(total_amount), round(total_amount * 100), NULL)::BIGINT AS billed,
           list_sum([if(isfinite(charge), round(charge * 100), 0)::BIGINT
                     FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                                    improvement_surcharge, congestion_surcharge, airport_fee]])
               AS charged
    FROM bronze
)
SELECT year, month, reasons, count(*) AS rejected_rows,
       coalesce(sum(billed), 0)::BIGINT AS billed_cents,
       coalesce(sum(charged) FILTER (billed IS NULL), 0)::BIGINT AS rebuilt_cents
FROM checked WHERE reasons <> '' GROUP BY ALL
