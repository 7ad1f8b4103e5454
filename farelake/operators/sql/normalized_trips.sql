SELECT source_path, vehicle_type, year, month, pickup_datetime, dropoff_datetime, pulocationid,
       dolocationid, vendorid, passenger_count, trip_distance, fare_amount, extra, tip_amount,
       total_amount
FROM (${sources/all_trips})
