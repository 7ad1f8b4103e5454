WITH amounts AS (
    SELECT vehicle_type, year, month, year::INT * 12 + month::INT AS place, column_name, amount
    FROM (${sources/metered_batches})
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (trip_distance, fare_amount, total_amount))
    WHERE month BETWEEN '01' AND '12'
), batches AS (SELECT DISTINCT vehicle_type, year, month, place FROM amounts), compared AS (
    SELECT batch.vehicle_type, batch.year, batch.month, column_name,
           count(amount) FILTER (amounts.place = batch.place) OVER up_to AS now_below,
           count(amount) FILTER (amounts.place < batch.place) OVER up_to AS past_below,
           count(amount) FILTER (amounts.place = batch.place) OVER pair AS value_count,
           count(amount) FILTER (amounts.place < batch.place) OVER pair AS previous_count
    FROM batches batch
    JOIN batches past ON past.vehicle_type = batch.vehicle_type AND past.place = batch.place - 1
    JOIN amounts ON amounts.vehicle_type = batch.vehicle_type
                AND amounts.place BETWEEN past.place AND batch.place
    WINDOW pair AS (PARTITION BY batch.vehicle_type, batch.place, column_name),
           up_to AS (PARTITION BY batch.vehicle_type, batch.place, column_name ORDER BY amount)
)
SELECT vehicle_type, year, month, column_name, value_count, previous_count,
       max(abs(now_below / nullif(value_count, 0) - past_below / nullif(previous_count, 0)))
           AS ks_distance
FROM compared
GROUP BY ALL
