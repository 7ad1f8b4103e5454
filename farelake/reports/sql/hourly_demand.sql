SELECT vehicle_type, borough AS pickup_borough, isodow(pickup_datetime)::INT AS pickup_weekday,
       hour(pickup_datetime)::INT AS pickup_hour, count(*) AS trips,
       median(duration_seconds) / 60 AS median_duration
FROM (${sources/all_trips}) LEFT JOIN (${operators/zones}) ON zone_id = pulocationid
WHERE kept
GROUP BY ALL
