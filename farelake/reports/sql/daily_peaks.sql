WITH driven AS (FROM (${sources/all_trips}) WHERE dropoff_datetime > pickup_datetime), changes AS (
    SELECT table_name, pickup_datetime AS instant, 1 AS change FROM driven
    UNION ALL SELECT table_name, dropoff_datetime, -1 FROM driven
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY table_name ORDER BY instant)::BIGINT AS under_way
    FROM changes
)
SELECT table_name, instant::DATE AS pickup_date, count(*) AS trips, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE change = 1
GROUP BY ALL
