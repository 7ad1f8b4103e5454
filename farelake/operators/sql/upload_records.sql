-- One row per record of each distinct message whose payload is JSON.
WITH messages AS (
    SELECT message_id, sent_at,
           json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.Records[*]') AS records
    FROM (SELECT DISTINCT * FROM upload_events)
), records AS (
    SELECT message_id, sent_at, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM messages
)
SELECT message_id, sent_at, place,
       record ->> '$.s3.bucket.name' AS bucket_name,
       record ->> '$.s3.object.key' AS encoded_key,
       replace(encoded_key, '%3D', '=') AS object_path,
       try_cast(record ->> '$.s3.object.size' AS BIGINT) AS size_bytes
FROM records
