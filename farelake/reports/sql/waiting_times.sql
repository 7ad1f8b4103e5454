SELECT license_num, borough AS pickup_borough, count(*) AS trips,
       quantile_cont(waited, 0.5) / 60 AS median_wait, quantile_cont(waited, 0.9) / 60 AS p90_wait
FROM (
    SELECT *, floor(epoch(pickup_datetime)) - floor(epoch(request_datetime)) AS waited
    FROM fhvhv_trips)
LEFT JOIN (SELECT zone_id, min(borough) AS borough FROM (${operators/zones}) GROUP BY ALL)
    ON zone_id = pulocationid
WHERE waited >= 0
GROUP BY ALL
