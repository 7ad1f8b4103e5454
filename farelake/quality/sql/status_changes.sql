WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY vehicle_type, year, month ORDER BY run DESC) AS age
    FROM (${quality/audit_results})
), runs AS (
    SELECT vehicle_type, year, month, max(run) FILTER (age = 2) AS previous_run, max(run) AS latest_run
    FROM aged GROUP BY ALL
), pairs AS (
    SELECT vehicle_type, year, month, constraint_name, previous_run, latest_run,
           max(status) FILTER (age = 2) AS previous_status, max(status) FILTER (age = 1) AS latest_status,
           max(message) FILTER (age = 1) AS message
    FROM aged JOIN runs USING (vehicle_type, year, month)
    WHERE previous_run IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (message),
       CASE WHEN previous_status IS NULL THEN 'added' WHEN latest_status IS NULL THEN 'removed'
            WHEN latest_status = 'Failure' THEN 'broke' ELSE 'recovered' END AS change_kind,
       message
FROM pairs
WHERE previous_status IS DISTINCT FROM latest_status
