-- The audit log of two runs, but for its random ids and free-text messages.
WITH trips AS (${sources/metered_trips}), zones AS (${operators/zones})
SELECT unnest(['2024-05-01T06:00:00Z', '2024-05-02T06:00:00Z']) AS run_timestamp,
       vehicle_type, year, month, check_name, constraint_name, constraint_status AS status
FROM (${quality/validate})
