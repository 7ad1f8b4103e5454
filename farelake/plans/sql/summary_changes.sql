WITH earlier AS (${plans/metered_summary}), later AS (
    WITH trips AS (${sources/metered_trips}),
         zones AS (SELECT *, ${operators/zone_id} AS zone_id FROM zone_lookup_next)
    FROM (${operators/summarise})
), paired AS (
    SELECT vehicle_type, year, month, puborough, doborough,
           max(total_trips) FILTER (is_old) AS old_trips,
           max(total_trips) FILTER (NOT is_old) AS new_trips,
           max(total_trip_distance) FILTER (is_old) AS old_distance,
           max(total_trip_distance) FILTER (NOT is_old) AS new_distance
    FROM (SELECT *, true AS is_old FROM earlier UNION ALL SELECT *, false FROM later)
    GROUP BY ALL
)
SELECT vehicle_type, year, month, puborough, doborough,
       CASE WHEN old_trips IS NULL THEN 'added' WHEN new_trips IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_trips, new_trips, old_distance, new_distance
FROM paired
WHERE old_trips IS DISTINCT FROM new_trips OR old_distance IS DISTINCT FROM new_distance
