SELECT table_name, source_path,
       min(pickup_datetime) AS min_pickup, max(pickup_datetime) AS max_pickup,
       min(dropoff_datetime) AS min_dropoff, max(dropoff_datetime) AS max_dropoff
FROM (${sources/all_trips})
GROUP BY ALL
