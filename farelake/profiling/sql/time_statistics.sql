-- Times are microseconds since the year 1, so that integer division always cuts downward.
WITH times AS (
    SELECT table_name, column_name, epoch_us(TIMESTAMP '0001-01-01') AS origin,
           (epoch_us(try_cast(value AS TIMESTAMP)) - origin)::HUGEINT AS micros
    FROM (${sources/trip_cells}) WHERE kind = 'TIMESTAMP'
), sorted_times AS (
    SELECT table_name, column_name, origin, count(micros) AS n, sum(micros) AS total,
           list(micros ORDER BY micros) FILTER (micros IS NOT NULL) AS xs
    FROM times GROUP BY ALL
), quarters AS (
    SELECT *, list_transform([n - 1, 2 * (n - 1), 3 * (n - 1)], lambda place:
        (xs[place // 4 + 1] * (4 - place % 4) + xs[(place + 3) // 4 + 1] * (place % 4))
        // 4000000 * 1000000) AS qs
    FROM sorted_times
)
SELECT table_name, column_name, n AS value_count,
       make_timestamp((total // n // 1000000 * 1000000 + origin)::BIGINT) AS mean_value,
       make_timestamp((xs[1] + origin)::BIGINT) AS min_value,
       make_timestamp((qs[1] + origin)::BIGINT) AS p25,
       make_timestamp((qs[2] + origin)::BIGINT) AS p50,
       make_timestamp((qs[3] + origin)::BIGINT) AS p75,
       make_timestamp((xs[-1] + origin)::BIGINT) AS max_value
FROM quarters
