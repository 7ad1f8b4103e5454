-- Step: one row per cell of the relation `source`, whose `source_path` stays as the row's label.
SELECT source_path, column_name, cell.kind AS kind, cell.value AS value
FROM (
    UNPIVOT (
        SELECT source_path,
               {'kind': typeof(COLUMNS(* EXCLUDE (source_path))),
                'value': COLUMNS(* EXCLUDE (source_path))::VARCHAR}
        FROM source
    ) ON COLUMNS(* EXCLUDE (source_path)) INTO NAME column_name VALUE cell
)
