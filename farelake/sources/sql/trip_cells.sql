-- Every cell of the trip tables as text, with its type. Each table also contributes one row of
-- nulls without a source_path, so that the columns of an empty table still show.
SELECT 'yellow_trips' AS table_name, * FROM (
    WITH source AS (FROM yellow_trips UNION ALL BY NAME SELECT NULL AS source_path)
    FROM (${sources/cells}))
UNION ALL SELECT 'green_trips', * FROM (
    WITH source AS (FROM green_trips UNION ALL BY NAME SELECT NULL AS source_path)
    FROM (${sources/cells}))
UNION ALL SELECT 'fhv_trips', * FROM (
    WITH source AS (FROM fhv_trips UNION ALL BY NAME SELECT NULL AS source_path)
    FROM (${sources/cells}))
UNION ALL SELECT 'fhvhv_trips', * FROM (
    WITH source AS (FROM fhvhv_trips UNION ALL BY NAME SELECT NULL AS source_path)
    FROM (${sources/cells}))
