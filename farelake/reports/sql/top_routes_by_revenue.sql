WITH zone_names AS (
    SELECT zone_id, min(zone_name) AS zone_name FROM (${operators/zones}) GROUP BY ALL
), routes AS (
    SELECT vehicle_type, year, month, pulocationid, dolocationid, count(*) AS trips,
           round(sum(total_amount::DECIMAL(28, 6)), 2)::DOUBLE AS revenue
    FROM (${sources/metered_trips}) WHERE kept AND total_amount IS NOT NULL GROUP BY ALL
)
SELECT vehicle_type, year, month,
       row_number() OVER (PARTITION BY vehicle_type, year, month
                          ORDER BY revenue DESC, pulocationid, dolocationid)::INT AS revenue_rank,
       pulocationid, dolocationid, origin.zone_name AS pickup_zone,
       destination.zone_name AS dropoff_zone, trips, revenue
FROM routes
LEFT JOIN zone_names origin ON origin.zone_id = pulocationid
LEFT JOIN zone_names destination ON destination.zone_id = dolocationid
QUALIFY revenue_rank <= 10
