-- The trips that the duration model learns from or scores.
SELECT table_name, pickup_datetime, pulocationid, dolocationid, trip_distance,
       duration_seconds / 60 AS trip_duration
FROM (${sources/metered_trips})
WHERE has_route AND trip_distance > 0 AND trip_distance <= 100 AND trip_duration BETWEEN 1 AND 180
