SELECT vehicle_type, year, month, column_name, min(amount) AS min_value,
       count(*) FILTER (amount < 0) AS negative_rows,
       (count(*) - negative_rows) / count(*) AS compliance,
       if(negative_rows = 0, 'Success', 'Failure') AS non_negative_status,
       if(min_value = 0, 'Success', 'Failure') AS min_status
FROM (${sources/metered_batches})
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
    passenger_count, trip_distance, fare_amount, extra, tip_amount, total_amount))
GROUP BY vehicle_type, year, month, column_name
