WITH zones AS (${operators/zones})
SELECT vehicle_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
       origin.borough AS puborough, destination.borough AS doborough, count(*) AS trips,
       count(*) FILTER (year || '-' || month > strftime(pickup_datetime, '%Y-%m')) AS late_trips,
       sum(trip_distance) AS total_trip_distance
FROM (${sources/metered_batches})
LEFT JOIN zones origin ON origin.zone_id = pulocationid
LEFT JOIN zones destination ON destination.zone_id = dolocationid
WHERE has_route AND pickup_datetime IS NOT NULL
GROUP BY ALL
