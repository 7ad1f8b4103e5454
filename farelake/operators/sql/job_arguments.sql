WITH uploads AS (
    SELECT message_id, bucket_name,
           replace(regexp_extract(encoded_key, '(?s)^(.*)/', 1), '%3D', '=') AS object_key,
           string_split(encoded_key, '/')[-1] AS object_file,
           nullif(regexp_extract(object_key, 'year=([0-9]{4})/month=([0-9]{2})', 1), '') AS year,
           nullif(regexp_extract(object_key, 'year=([0-9]{4})/month=([0-9]{2})', 2), '') AS month
    FROM (${operators/upload_records})
    WHERE place = 1 AND bucket_name IS NOT NULL AND encoded_key IS NOT NULL
)
SELECT message_id,
       CASE WHEN bucket_name IS NULL THEN 'bad_event'
            WHEN year IS NULL THEN 'no_period' ELSE 'start' END AS status,
       bucket_name, object_key, object_file,
       's3://' || bucket_name || '/raw/taxi-zones/taxi_zone_lookup.csv' AS reference_file_path,
       CASE WHEN year IS NOT NULL THEN split_part(object_key, '/', 2) END AS vehicle_type,
       year, month
FROM (SELECT DISTINCT message_id FROM upload_events) LEFT JOIN uploads USING (message_id)
