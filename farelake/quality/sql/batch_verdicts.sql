WITH trips AS (${sources/all_trips}), zones AS (${operators/zones})
SELECT vehicle_type, year, month, checked_rows,
       count(*) FILTER (constraint_status = 'Failure') AS failed_constraints,
       CASE WHEN bool_or(check_status = 'Error') THEN 'Error'
            WHEN failed_constraints > 0 THEN 'Warning' ELSE 'Success' END AS status,
       failed_constraints = 0 AS passed
FROM (${quality/validate})
GROUP BY vehicle_type, year, month, checked_rows
