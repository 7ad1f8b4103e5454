WITH announcements AS (${operators/upload_records}), delivered AS (
    SELECT *, (SELECT min(sent_at) FROM announcements WHERE object_path = source_path) AS first_sent
    FROM (SELECT DISTINCT vehicle_type, year, month, source_path FROM (${sources/all_trips}))
    WHERE year IS NOT NULL
)
SELECT vehicle_type, year, month, count(*) AS files, count(first_sent) AS announced_files,
       min(first_sent) AS first_file_at, max(first_sent) AS last_file_at,
       (last_file_at::DATE - last_day(try_cast(year || '-' || month || '-01' AS DATE)))::INT
           AS days_to_complete
FROM delivered
GROUP BY vehicle_type, year, month
