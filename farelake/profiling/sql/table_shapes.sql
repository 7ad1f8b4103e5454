-- The cells cover every column but source_path.
SELECT table_name, count(source_path) // count(DISTINCT column_name) AS row_count,
       count(DISTINCT column_name)::INT + 1 AS column_count
FROM (${sources/trip_cells})
GROUP BY table_name
UNION ALL
SELECT 'zone_lookup', count(*), (SELECT count(*)::INT FROM (DESCRIBE zone_lookup)) FROM zone_lookup
