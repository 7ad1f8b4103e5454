SELECT *, trips / sum(trips) OVER market AS trip_share, trips = max(trips) OVER market AS is_leader
FROM (
    SELECT vehicle_type, year, month, borough AS pickup_borough, count(*) AS trips
    FROM (${sources/all_trips}) LEFT JOIN (${operators/zones}) ON zone_id = pulocationid
    WHERE kept GROUP BY ALL)
WINDOW market AS (PARTITION BY year, month, pickup_borough)
