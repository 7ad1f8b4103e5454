WITH keyed AS (FROM (${sources/all_trips}) WHERE has_key), versions AS (
    SELECT table_name, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
           count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (source_path, vehicle_type, year, month, kept) FROM keyed)
    GROUP BY ALL
), repeated AS (
    SELECT table_name, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
           count(*) AS copies, count(DISTINCT source_path) AS files
    FROM keyed GROUP BY ALL HAVING copies > 1
)
SELECT * FROM repeated NATURAL JOIN versions
