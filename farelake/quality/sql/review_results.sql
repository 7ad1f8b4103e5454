WITH metrics AS (
    SELECT count(*)::DOUBLE AS size, min(trip_distance) AS min,
           avg((passenger_count IS NOT NULL)::INT) AS complete,
           avg((copies = 1)::INT) FILTER (flag IS NOT NULL) AS "unique",
           avg(coalesce(flag IN ('Y', 'N'), true)::INT) AS contained_in,
           avg(coalesce(trip_distance >= 0, true)::INT) AS non_negative
    FROM (SELECT *, store_and_fwd_flag AS flag,
                 count(*) OVER (PARTITION BY store_and_fwd_flag) AS copies
          FROM yellow_trips)
), results AS (
    SELECT unnest(['Review Check', 'Review Check 2']) AS check_name,
           unnest(['Error', 'Warning']) AS check_level, constraint_name, metric,
           coalesce(CASE constraint_name WHEN 'size' THEN metric >= 3 WHEN 'min' THEN metric = 0
                    ELSE metric = 1 END, false) AS passed
    FROM metrics UNPIVOT INCLUDE NULLS (metric FOR constraint_name IN (COLUMNS(*)))
)
SELECT * EXCLUDE (passed), if(passed, 'Success', 'Failure') AS constraint_status,
       if(bool_and(passed) OVER (), 'Success', check_level) AS check_status,
       if(bool_and(passed) OVER (), 'Success', 'Error') AS suite_status
FROM results
