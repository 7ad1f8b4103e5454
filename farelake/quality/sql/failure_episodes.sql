WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'Success') OVER history AS episode,
           lead(run) OVER history AS next_run, lead(run_time) OVER history AS next_time
    FROM (${quality/audit_results})
    WINDOW history AS (PARTITION BY vehicle_type, year, month, constraint_name ORDER BY run)
)
SELECT vehicle_type, year, month, constraint_name, min(run) AS first_failed_run,
       max(run) AS last_failed_run, count(*) AS failed_runs, last(next_run ORDER BY run) AS recovered_run,
       date_diff('second', min(run_time), last(next_time ORDER BY run)) AS seconds_to_recover
FROM numbered
WHERE status = 'Failure'
GROUP BY vehicle_type, year, month, constraint_name, episode
