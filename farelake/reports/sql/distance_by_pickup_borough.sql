SELECT pickup_borough, ${functions/round_fraction} AS avg_trip_distance
FROM (
    SELECT puborough AS pickup_borough,
           [sum(total_trip_distance::DECIMAL(28, 2)), sum(total_trips)::BIGINT] AS fraction
    FROM (${plans/metered_summary}) GROUP BY ALL)
ORDER BY avg_trip_distance DESC NULLS LAST, pickup_borough NULLS LAST
