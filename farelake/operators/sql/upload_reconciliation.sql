WITH announced AS (
    SELECT object_path AS source_path, count(DISTINCT message_id) AS named,
           count(DISTINCT message_id) FILTER (place = 1) AS named_first
    FROM (${operators/upload_records})
    WHERE starts_with(object_path, 'raw/') AND ends_with(object_path, '.parquet')
    GROUP BY ALL
), delivered AS (SELECT source_path, count(*) AS trips FROM (${sources/all_trips}) GROUP BY ALL)
SELECT source_path, coalesce(named, 0) AS messages,
       coalesce(named_first, 0) AS first_record_messages, coalesce(trips, 0) AS row_count,
       CASE WHEN row_count = 0 THEN 'missing' WHEN messages = 0 THEN 'unannounced'
            WHEN first_record_messages = 0 THEN 'skipped' ELSE 'ok' END AS status
FROM announced FULL JOIN delivered USING (source_path)
