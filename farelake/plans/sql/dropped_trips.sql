SELECT table_name, source_path, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       CASE WHEN year IS NULL THEN 'no_batch'
            WHEN duration_seconds IS NULL THEN 'null_time'
            WHEN year(pickup_datetime) <> year::INT THEN 'pickup_year'
            WHEN month(dropoff_datetime) <> month::INT THEN 'dropoff_month'
            ELSE 'null_location' END AS reason
FROM (${sources/all_trips})
WHERE NOT kept
