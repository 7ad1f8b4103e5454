-- Each file is summarised and validated as if it were a vehicle type of its own.
WITH files AS (
    SELECT table_name, source_path, vehicle_type, year, month, count(*) AS file_rows,
           table_name || '/' || source_path AS file
    FROM (${sources/metered_trips}) GROUP BY ALL
), trips AS (
    SELECT * REPLACE (table_name || '/' || source_path AS vehicle_type) FROM (${sources/metered_batches})
), zones AS (${operators/zones}), verdicts AS (
    SELECT vehicle_type AS file,
           CASE WHEN bool_or(check_status = 'Error') THEN 'Error'
                WHEN bool_or(check_status = 'Warning') THEN 'Warning' ELSE 'Success' END AS status
    FROM (${quality/validate}) GROUP BY 1
), stored AS (
    SELECT vehicle_type AS file, count(*) AS pairs, sum(total_trips)::BIGINT AS counted,
           sum(total_trip_distance) AS miles
    FROM (${operators/summarise}) GROUP BY 1
)
SELECT table_name, source_path, 'loaded' AS outcome, vehicle_type, year, month,
       file_rows AS raw_rows, status AS quality_status, coalesce(pairs, 0) AS stage_rows,
       coalesce(counted, 0) AS total_trips, coalesce(miles, 0) AS total_trip_distance
FROM files JOIN verdicts USING (file) LEFT JOIN stored USING (file)
UNION ALL BY NAME
SELECT table_name, source_path, 'no_period' AS outcome FROM files WHERE year IS NULL
