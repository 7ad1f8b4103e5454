SELECT * EXCLUDE (fraction), ${functions/round_fraction} AS avg_revenue_per_trip
FROM (
    SELECT vehicle_type, puborough AS pickup_borough, doborough AS dropoff_borough,
           [sum(avg_total_amount::DECIMAL(18, 2) * total_trips), sum(total_trips)::BIGINT]
               AS fraction
    FROM (${plans/metered_summary}) GROUP BY ALL HAVING sum(total_trips) > 100)
ORDER BY avg_revenue_per_trip DESC NULLS LAST, 1, 2 NULLS LAST, 3 NULLS LAST
