-- Every row of the four trip tables under shared column names, with its batch or nulls.
WITH stacked AS (
    SELECT 'yellow_trips' AS table_name,
           * RENAME (tpep_pickup_datetime AS pickup_datetime,
                     tpep_dropoff_datetime AS dropoff_datetime)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green_trips' AS table_name,
           * RENAME (lpep_pickup_datetime AS pickup_datetime,
                     lpep_dropoff_datetime AS dropoff_datetime)
    FROM green_trips
    UNION ALL BY NAME SELECT 'fhv_trips' AS table_name, * FROM fhv_trips
    UNION ALL BY NAME SELECT 'fhvhv_trips' AS table_name, * FROM fhvhv_trips
), dated AS (
    SELECT *,
           nullif(regexp_extract(source_path, 'year=([0-9]{4})/month=([0-9]{2})', 1), '') AS year,
           nullif(regexp_extract(source_path, 'year=([0-9]{4})/month=([0-9]{2})', 2), '') AS month
    FROM stacked
)
SELECT *,
       CASE WHEN year IS NOT NULL THEN split_part(source_path, '/', 2) END AS vehicle_type,
       (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime)))::BIGINT AS duration_seconds,
       pulocationid IS NOT NULL AND dolocationid IS NOT NULL AS has_route,
       has_route AND duration_seconds IS NOT NULL AS has_key,
       coalesce(has_route AND year(pickup_datetime) = year::INT
                AND month(dropoff_datetime) = month::INT, false) AS kept
FROM dated
