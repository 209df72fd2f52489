WITH charges AS (
    SELECT pulocationid, dolocationid, tpep_pickup_datetime,
           round(total_amount * 100)::BIGINT AS amount_cents
    FROM silver WHERE total_amount > 0 AND isfinite(total_amount)
), quartiles AS (
    SELECT pulocationid, dolocationid,
           list_sort(list(amount_cents))[ceil(0.25 * count(*))::BIGINT] AS q1_cents,
           list_sort(list(amount_cents))[ceil(0.75 * count(*))::BIGINT] AS q3_cents
    FROM charges GROUP BY ALL HAVING count(*) >= 5
)
SELECT * FROM charges JOIN quartiles USING (pulocationid, dolocationid)
WHERE greatest(q1_cents - amount_cents, amount_cents - q3_cents) > 3 * (q3_cents - q1_cents)
