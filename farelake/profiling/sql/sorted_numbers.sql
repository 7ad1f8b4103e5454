-- All values of each numeric column, among which an estimate's rank can be looked up.
SELECT table_name, column_name,
       list_sort(list(try_cast(value AS DOUBLE)) FILTER (value IS NOT NULL)) AS numbers
FROM (${sources/trip_cells})
WHERE kind IN ('BIGINT', 'DOUBLE')
GROUP BY ALL
ORDER BY table_name, column_name
