-- Per batch, the rows of the least-squares problem: 1, miles, minutes and fare.
SELECT vehicle_type, year, month,
       list([1, trip_distance, duration_seconds / 60, fare_amount]) AS observations
FROM (${sources/metered_trips})
WHERE kept AND ratecodeid = 1 AND duration_seconds BETWEEN 1 AND 180 * 60
  AND trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0 AND fare_amount <= 500
GROUP BY ALL
HAVING count(*) >= 10
ORDER BY vehicle_type, year, month
