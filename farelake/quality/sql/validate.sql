-- Step: the seven trip constraints for each batch of the relation `trips`, given `zones`.
WITH checked AS (
    SELECT *, ['EWR', 'Queens', 'Bronx', 'Manhattan', 'Staten Island', 'Brooklyn'] AS listed,
           count(*) OVER (PARTITION BY vehicle_type, year, month, pickup_datetime,
                          dropoff_datetime, pulocationid, dolocationid) AS copies
    FROM (${operators/enrich})
), shares AS (
    SELECT vehicle_type, year, month, count(*) AS trip_rows,
           count(pickup_datetime) / count(*) AS complete_pickup,
           count(dropoff_datetime) / count(*) AS complete_dropoff,
           count(pulocationid) / count(*) AS complete_pulocationid,
           count(dolocationid) / count(*) AS complete_dolocationid,
           avg(coalesce(list_contains(listed, puborough), true)::INT) AS contained_puborough,
           avg(coalesce(list_contains(listed, doborough), true)::INT) AS contained_doborough,
           count(*) FILTER (copies = 1) / count(*) AS unique_trip
    FROM checked GROUP BY ALL
), batches AS (SELECT DISTINCT vehicle_type, year, month FROM trips WHERE year IS NOT NULL),
results AS (
    SELECT *,
           'Data Validation - ' || CASE split_part(constraint_name, '_', 1)
               WHEN 'complete' THEN 'Nullity Checks'
               WHEN 'contained' THEN 'NYC Borough Boundaries'
               ELSE 'Duplicates' END AS check_name,
           if(constraint_name LIKE 'complete%', 'Error', 'Warning') AS check_level,
           coalesce(metric = 1, false) AS passed
    FROM (FROM batches LEFT JOIN shares USING (vehicle_type, year, month))
    UNPIVOT INCLUDE NULLS (metric FOR constraint_name IN (COLUMNS('^(complete|contained|unique)_')))
)
SELECT vehicle_type, year, month, check_name, check_level,
       if(bool_and(passed) OVER (PARTITION BY vehicle_type, year, month, check_name),
          'Success', check_level) AS check_status,
       constraint_name, metric, if(passed, 'Success', 'Failure') AS constraint_status,
       coalesce(trip_rows, 0) AS checked_rows
FROM results
