WITH key_copies AS (
    SELECT table_name, count(*) AS copies FROM (${sources/all_trips})
    WHERE coalesce(pickup_datetime, dropoff_datetime) IS NOT NULL
       OR coalesce(pulocationid, dolocationid) IS NOT NULL
    GROUP BY table_name, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
    UNION ALL SELECT 'upload_events', count(*) FROM upload_events GROUP BY message_id
    UNION ALL SELECT 'zone_lookup', count(*) FROM zone_lookup
    WHERE locationid IS NOT NULL GROUP BY locationid
), checked AS (
    SELECT unnest(['yellow_trips', 'green_trips', 'fhv_trips', 'fhvhv_trips', 'upload_events',
                   'zone_lookup']) AS table_name
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS key_rows, count(copies) AS distinct_keys,
       count(*) FILTER (copies = 1) AS single_keys, single_keys / sum(copies) AS uniqueness,
       if(uniqueness = 1, 'Success', 'Failure') AS status
FROM checked LEFT JOIN key_copies USING (table_name)
GROUP BY table_name
