-- Step: the borough pair summary of the relations `trips` and `zones`.
-- Each measure is an exact fraction, which integer division rounds to cents.
WITH exact AS (
    SELECT vehicle_type, year, month, puborough, doborough, vendorid, duration_seconds,
           COLUMNS('^(trip_distance|passenger_count|extra|.*_amount)$')::DECIMAL(28, 6)
    FROM (${operators/enrich})
), fractions AS (
    SELECT vehicle_type, year, month, puborough, doborough, count(vendorid) AS total_trips,
           [[sum(trip_distance), count(trip_distance)],
            [sum(duration_seconds)::BIGINT, 60 * count(*)],
            [sum(passenger_count), count(passenger_count)],
            [sum(total_amount), count(total_amount)],
            [sum(tip_amount), count(tip_amount)],
            [sum(fare_amount), count(fare_amount)],
            [sum(extra), count(extra)],
            [sum(trip_distance), 1],
            [sum(duration_seconds)::BIGINT, 60]] AS parts
    FROM exact
    GROUP BY ALL
), rounded AS (
    SELECT *, list_transform(parts, lambda fraction: ${functions/round_fraction}) AS measures
    FROM fractions
)
SELECT * EXCLUDE (parts, measures),
       measures[1] AS avg_trip_distance, measures[2] AS avg_trip_duration,
       measures[3] AS avg_passenger_count, measures[4] AS avg_total_amount,
       measures[5] AS avg_tip_amount, measures[6] AS avg_fare_amount, measures[7] AS avg_extra,
       measures[8] AS total_trip_distance, measures[9] AS total_trip_duration
FROM rounded
