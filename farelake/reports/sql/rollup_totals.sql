SELECT (4 - bit_count(grouping(vehicle_type, year, month, puborough)))::INT AS depth,
       vehicle_type, year, month, puborough AS pickup_borough,
       sum(total_trips)::BIGINT AS total_trips,
       sum(total_trip_distance::DECIMAL(28, 2))::DOUBLE AS total_trip_distance,
       sum(total_trip_duration::DECIMAL(28, 2))::DOUBLE AS total_trip_duration
FROM (${plans/metered_summary})
GROUP BY ROLLUP (vehicle_type, year, month, puborough)
HAVING count(*) > 0
