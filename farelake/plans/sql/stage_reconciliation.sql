WITH trips AS (${sources/metered_batches}), zones AS (${operators/zones}), delivered AS (
    SELECT vehicle_type, year, month, count(*) AS raw_rows, count(*) FILTER (kept) AS kept_rows,
           sum(total_amount::DECIMAL(28, 6)) FILTER (kept) AS amounts
    FROM trips GROUP BY ALL
), joined AS (
    SELECT vehicle_type, year, month, count(*) AS joined_rows, count(vendorid) AS vendor_rows
    FROM (${operators/enrich}) GROUP BY ALL
), summarised AS (
    SELECT vehicle_type, year, month, sum(total_trips) AS counted,
           sum(avg_total_amount::DECIMAL(18, 2) * total_trips) AS weighted
    FROM (${operators/summarise}) GROUP BY ALL
)
SELECT vehicle_type, year, month, raw_rows, raw_rows - kept_rows AS dropped_rows,
       coalesce(joined_rows, 0) - kept_rows AS multiplied_rows,
       coalesce(joined_rows - vendor_rows, 0) AS vendorless_rows,
       coalesce(counted, 0)::BIGINT AS stage_trips,
       coalesce(amounts, 0)::DOUBLE AS kept_revenue, coalesce(weighted, 0)::DOUBLE AS stage_revenue
FROM delivered
LEFT JOIN joined USING (vehicle_type, year, month)
LEFT JOIN summarised USING (vehicle_type, year, month)
