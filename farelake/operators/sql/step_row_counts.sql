WITH trips AS (${sources/metered_batches}), zones AS (${operators/zones}),
before_join AS (
    SELECT vehicle_type, year, month, count(*) AS raw, (SELECT count(*) FROM zones) AS zones,
           count(*) FILTER (kept) AS filtered, count(*) FILTER (kept) AS with_duration
    FROM trips GROUP BY vehicle_type, year, month
), after_join AS (
    SELECT vehicle_type, year, month, count(*) AS joined,
           count(DISTINCT (puborough, doborough)) AS aggregated
    FROM (${operators/enrich}) GROUP BY ALL
)
SELECT vehicle_type, year, month, step, coalesce(row_count, 0) AS row_count
FROM (FROM before_join LEFT JOIN after_join USING (vehicle_type, year, month))
UNPIVOT INCLUDE NULLS (
    row_count FOR step IN (raw, zones, filtered, with_duration, joined, aggregated))
