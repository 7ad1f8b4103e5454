SELECT table_name, source_path, column_name, count(*) AS row_count,
       count(*) - count(value) AS null_rows, count(value) / count(*) AS completeness,
       if(null_rows = 0, 'Success', 'Failure') AS status
FROM (${sources/trip_cells})
WHERE source_path IS NOT NULL
GROUP BY table_name, source_path, column_name
