-- The exact counts that the sketches estimate.
SELECT vehicle_type, year_month, count(*) AS row_count,
       count(DISTINCT (pickup_datetime, dropoff_datetime, pulocationid, dolocationid))
           AS distinct_keys
FROM (
    SELECT *, unnest([year || '-' || month, 'all']) AS year_month
    FROM (${sources/all_trips}) WHERE has_key AND year IS NOT NULL)
GROUP BY ALL
ORDER BY vehicle_type, year_month
