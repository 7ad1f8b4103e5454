WITH trips AS (${sources/all_trips}), zones AS (${operators/zones})
SELECT vehicle_type, year, month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       vendorid, passenger_count, trip_distance, fare_amount, extra, tip_amount, total_amount,
       trip_duration, puborough, doborough
FROM (${operators/enrich})
