WITH trips AS (${sources/metered_batches}), history AS (
    SELECT batch.*, vendorid, total_amount,
           coalesce(pickup_datetime, dropoff_datetime) IS NOT NULL
               OR coalesce(pulocationid, dolocationid) IS NOT NULL AS is_keyed,
           count(*) OVER (PARTITION BY batch.vehicle_type, batch.year, batch.month,
                          pickup_datetime, dropoff_datetime, pulocationid, dolocationid) AS copies
    FROM (SELECT DISTINCT vehicle_type, year, month FROM trips) batch
    JOIN trips ON trips.vehicle_type = batch.vehicle_type
              AND trips.year || trips.month <= batch.year || batch.month
)
SELECT vehicle_type, year, month, count(*) AS row_count,
       count(vendorid) / count(*) AS vendor_completeness, min(total_amount) AS min_total_amount,
       avg((copies = 1)::INT) FILTER (is_keyed) AS uniqueness
FROM history
GROUP BY ALL
