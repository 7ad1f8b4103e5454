WITH monthly AS (
    SELECT vehicle_type, year, month, puborough AS pickup_borough,
           try_cast(year || '-' || month || '-01' AS DATE) AS first_day,
           sum(total_trips)::BIGINT AS total_trips
    FROM (${plans/metered_summary}) GROUP BY ALL
)
SELECT this.* EXCLUDE (first_day), past.total_trips AS previous_trips,
       (this.total_trips - past.total_trips) / nullif(past.total_trips, 0) AS growth,
       sum(this.total_trips) OVER (PARTITION BY this.vehicle_type, this.pickup_borough, this.year
                                   ORDER BY this.month)::BIGINT AS year_to_date_trips
FROM monthly this
LEFT JOIN monthly past ON past.vehicle_type = this.vehicle_type
    AND past.pickup_borough IS NOT DISTINCT FROM this.pickup_borough
    AND past.first_day + INTERVAL 1 MONTH = this.first_day
