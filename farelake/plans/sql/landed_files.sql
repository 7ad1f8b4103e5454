SELECT table_name, source_path, if(year IS NULL, 'rejected', 'landed') AS status,
       vehicle_type, year, month, count(*) AS row_count
FROM (${sources/all_trips})
GROUP BY ALL
