SELECT date_trunc('hour', pickup_datetime) AS hour_start, borough AS pickup_borough,
       count(*) AS trips, sum(passenger_count) AS passengers
FROM (${sources/metered_trips}) LEFT JOIN (${operators/zones}) ON zone_id = pulocationid
WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
