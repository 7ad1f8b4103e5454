-- Step: the kept rows of the relation `trips`, with their boroughs from the relation `zones`.
SELECT trips.*, duration_seconds / 60 AS trip_duration,
       origin.borough AS puborough, destination.borough AS doborough
FROM trips
LEFT JOIN zones origin ON origin.zone_id = pulocationid
LEFT JOIN zones destination ON destination.zone_id = dolocationid
WHERE kept
