SELECT dropoff_borough, ${functions/round_fraction} AS avg_trip_duration
FROM (
    SELECT doborough AS dropoff_borough,
           [sum(total_trip_duration::DECIMAL(28, 2)), sum(total_trips)::BIGINT] AS fraction
    FROM (${plans/metered_summary}) GROUP BY ALL)
ORDER BY avg_trip_duration DESC NULLS LAST, dropoff_borough NULLS LAST
