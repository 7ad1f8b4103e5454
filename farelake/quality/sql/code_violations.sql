WITH trips AS (${sources/metered_batches}), codes AS (
    SELECT vehicle_type, year, month, 'store_and_fwd_flag' AS column_name,
           store_and_fwd_flag AS code, store_and_fwd_flag NOT IN ('Y', 'N') AS violates
    FROM trips
    UNION ALL
    SELECT vehicle_type, year, month, 'payment_type', payment_type::VARCHAR,
           payment_type NOT IN (1, 2, 3, 4)
    FROM trips
)
SELECT vehicle_type, year, month, column_name,
       coalesce(sum(uses) FILTER (violates), 0)::BIGINT AS violations,
       (sum(uses) - violations) / sum(uses) AS compliance,
       if(violations = 0, 'Success', 'Failure') AS status,
       first(code ORDER BY uses DESC, code) FILTER (violates) AS top_violation
FROM (SELECT *, count(*) AS uses FROM codes GROUP BY ALL)
GROUP BY vehicle_type, year, month, column_name
