WITH delivered AS (${sources/metered_batches}), winners AS (
    SELECT file.* FROM (${operators/job_arguments}) arguments
    JOIN upload_events USING (message_id)
    JOIN (SELECT DISTINCT vehicle_type, year, month, source_path FROM delivered) file
      ON source_path = object_key || '/' || object_file
    QUALIFY row_number() OVER (PARTITION BY file.vehicle_type, file.year, file.month
                               ORDER BY sent_at DESC, message_id DESC) = 1
), trips AS (FROM delivered SEMI JOIN winners USING (source_path)), zones AS (${operators/zones})
SELECT * FROM (${operators/summarise}) JOIN winners USING (vehicle_type, year, month)
