WITH cents AS (
    SELECT vehicle_type, year, month, vendorid,
           coalesce(
               round(COLUMNS('_amount$|^extra$|_surcharge$')::VARCHAR::DECIMAL(38, 18) * 100), 0)
    FROM (${sources/metered_batches}) WHERE total_amount IS NOT NULL
), differences AS (
    SELECT *, (total_amount - fare_amount - extra - tip_amount - tolls_amount
               - congestion_surcharge)::BIGINT AS difference
    FROM cents
)
SELECT vehicle_type, year, month, vendorid, count(*) AS checked_rows,
       count(*) FILTER (difference <> 0) AS mismatched_rows,
       sum(difference)::BIGINT AS net_difference_cents,
       max(abs(difference)) AS largest_difference_cents
FROM differences
GROUP BY ALL
