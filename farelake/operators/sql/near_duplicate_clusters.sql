-- Compares all pairs, so it suits small tables only.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT table_name, vendorid, pulocationid, dolocationid, trip_distance,
               pickup_datetime AS pickup, dropoff_datetime AS dropoff, count(*) AS copies
        FROM (${sources/metered_trips})
        WHERE has_key AND vendorid IS NOT NULL AND trip_distance IS NOT NULL
        GROUP BY ALL)
), links AS MATERIALIZED (
    SELECT a.id AS id, b.id AS other
    FROM points a
    JOIN points b USING (table_name, vendorid, pulocationid, dolocationid, trip_distance)
    WHERE abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 15000000
      AND abs(epoch_us(a.dropoff) - epoch_us(b.dropoff)) <= 15000000
), reached AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT table_name, vendorid, pulocationid, dolocationid, trip_distance,
       min(pickup) AS first_pickup, first(dropoff ORDER BY pickup, dropoff) AS first_dropoff,
       max(pickup) AS last_pickup, sum(copies)::BIGINT AS row_count
FROM points JOIN (SELECT id, min(other) AS root FROM reached GROUP BY id) USING (id)
GROUP BY table_name, vendorid, pulocationid, dolocationid, trip_distance, root
HAVING row_count > 1
