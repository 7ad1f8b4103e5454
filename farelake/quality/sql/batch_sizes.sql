WITH delivered AS MATERIALIZED (
    SELECT vehicle_type, make_date(year::INT, month::INT, 1) AS first_day, count(*) AS trips
    FROM (${sources/all_trips}) WHERE month BETWEEN '01' AND '12' GROUP BY ALL
), calendar AS (
    SELECT vehicle_type,
           unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)
                   FROM delivered))::DATE AS first_day
    FROM (SELECT DISTINCT vehicle_type FROM delivered)
)
SELECT vehicle_type, strftime(first_day, '%Y') AS year, strftime(first_day, '%m') AS month,
       coalesce(trips, 0) AS row_count,
       lag(row_count) OVER (PARTITION BY vehicle_type ORDER BY first_day) AS previous_rows,
       if(row_count < 3 OR row_count < previous_rows / 2, 'Failure', 'Success') AS status
FROM calendar LEFT JOIN delivered USING (vehicle_type, first_day)
