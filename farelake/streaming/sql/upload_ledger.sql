SELECT bucket_name, object_path, count(DISTINCT message_id) AS messages,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       first(size_bytes ORDER BY sent_at DESC, message_id DESC, place DESC) AS size_bytes
FROM (${operators/upload_records})
WHERE bucket_name IS NOT NULL AND object_path IS NOT NULL
GROUP BY ALL
