-- The entry that counts for each batch, run and constraint.
SELECT vehicle_type, year, month, constraint_name, run_timestamp AS run, status, message,
       try_strptime(run_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS run_time
FROM audit_history
WHERE vehicle_type || year || month || constraint_name IS NOT NULL
  AND status IN ('Success', 'Failure')
  AND strftime(run_time, '%Y-%m-%dT%H:%M:%SZ') = run_timestamp
QUALIFY row_number() OVER (
    PARTITION BY vehicle_type, year, month, constraint_name, run_timestamp ORDER BY entry_id DESC
) = 1
