-- The for-hire trips, each with the part that it plays in inferring boroughs.
WITH certain AS (
    SELECT zone_id, min(borough) AS actual_borough
    FROM (${operators/zones}) GROUP BY zone_id HAVING count(DISTINCT borough) = 1
)
SELECT table_name, pickup_datetime, dropoff_datetime, dolocationid,
       CASE WHEN pulocationid IS NULL THEN 'missing'
            WHEN actual_borough IS NULL THEN 'unused'
            WHEN pickup_datetime < '2024-03-01' THEN 'train' ELSE 'test' END AS row_role,
       actual_borough
FROM (${sources/all_trips}) LEFT JOIN certain ON zone_id = pulocationid
WHERE table_name IN ('fhv_trips', 'fhvhv_trips')
  AND duration_seconds IS NOT NULL AND dolocationid IS NOT NULL
