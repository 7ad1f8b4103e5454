WITH trips AS (${sources/metered_trips}), zones AS (${operators/zones})
SELECT * EXCLUDE (fraction), ${functions/round_fraction} AS avg_revenue_per_trip
FROM (
    SELECT vehicle_type, puborough AS pickup_borough, doborough AS dropoff_borough,
           count(*) AS trips, [sum(total_amount::DECIMAL(28, 6)), count(*)] AS fraction
    FROM (${operators/enrich}) WHERE total_amount IS NOT NULL GROUP BY ALL HAVING count(*) > 100)
