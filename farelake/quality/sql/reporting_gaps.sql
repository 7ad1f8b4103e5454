SELECT table_name, vendorid,
       lag(pickup) OVER (PARTITION BY table_name, vendorid ORDER BY pickup) AS gap_start,
       pickup AS gap_end, date_diff('second', gap_start, pickup) AS gap_seconds
FROM (
    SELECT DISTINCT table_name, vendorid, date_trunc('second', pickup_datetime) AS pickup
    FROM (${sources/metered_batches})
    WHERE vendorid IS NOT NULL AND strftime(pickup_datetime, '%Y%m') = year || month)
QUALIFY gap_seconds > 6 * 3600
