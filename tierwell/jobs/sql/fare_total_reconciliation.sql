WITH gaps AS (
    SELECT year::INT AS year, month::INT AS month, vendorid,
           round(total_amount * 100)::BIGINT - list_sum([
               if(isfinite(charge), round(charge * 100), 0)::BIGINT
               FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                              improvement_surcharge, congestion_surcharge, airport_fee,
                              cbd_congestion_fee]]) AS gap
    FROM delivered WHERE held_in IN ('trips', 'trips_extended') AND isfinite(total_amount)
)
SELECT year, month, vendorid, count(*) AS checked_rows, count(*) FILTER (gap < 0) AS under_rows,
       count(*) FILTER (gap > 0) AS over_rows, sum(gap)::BIGINT AS gap_cents
FROM gaps GROUP BY ALL
