WITH records AS (
    SELECT table_name, source_path, year, month,
           row(*COLUMNS(* EXCLUDE (source_path, vehicle_type, year, month, kept))) AS record
    FROM (${sources/all_trips})
), traced AS (
    SELECT *, first(source_path) OVER (PARTITION BY record ORDER BY year, month, source_path)
                  AS original_path
    FROM records
)
SELECT table_name, source_path, original_path, count(*) AS resent_rows
FROM traced
WHERE source_path <> original_path
GROUP BY ALL
