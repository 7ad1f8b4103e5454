WITH trips AS (${sources/all_trips}), ends AS (
    SELECT table_name, pulocationid AS location_id, true AS is_pickup FROM trips
    UNION ALL SELECT table_name, dolocationid, false FROM trips
), usage AS (
    SELECT table_name, location_id,
           count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM ends WHERE location_id IS NOT NULL GROUP BY ALL
)
SELECT table_name, location_id,
       CASE WHEN count(zone_id) = 0 THEN 'unmatched'
            WHEN count(zone_id) > 1 THEN 'repeated'
            WHEN min(borough) IS NULL THEN 'no_borough'
            WHEN min(borough) NOT IN ('EWR', 'Queens', 'Bronx', 'Manhattan', 'Staten Island',
                                      'Brooklyn') THEN 'off_list' END AS problem,
       count(zone_id) AS lookup_rows, pickups, dropoffs
FROM usage LEFT JOIN (${operators/zones}) ON zone_id = location_id
GROUP BY table_name, location_id, pickups, dropoffs
HAVING problem IS NOT NULL
