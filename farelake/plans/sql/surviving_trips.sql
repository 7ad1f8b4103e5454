SELECT table_name, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, source_path,
       total_amount, count(*) OVER same_key - 1 AS removed_rows
FROM (${sources/metered_trips})
WHERE has_key
WINDOW same_key AS (
    PARTITION BY table_name, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)
QUALIFY row_number() OVER (same_key ORDER BY total_amount DESC NULLS LAST, source_path) = 1
