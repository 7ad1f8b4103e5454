SELECT table_name, column_name, value AS column_value, count(*) AS row_count
FROM (${sources/trip_cells})
WHERE kind = 'VARCHAR' AND source_path IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'zone_lookup', column_name, column_value, count(*)
FROM zone_lookup UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, column_value
