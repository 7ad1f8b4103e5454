SELECT table_name, source_path, count(*) AS row_count,
       count(*) FILTER (duration_seconds IS NULL) AS null_time_rows,
       count(*) FILTER (NOT has_route) AS null_location_rows,
       count(duration_seconds) FILTER (year IS NULL OR year(pickup_datetime) <> year::INT
                                       OR month(dropoff_datetime) <> month::INT) AS off_period_rows,
       count(*) FILTER (NOT kept) AS dropped_rows, dropped_rows * 20 > row_count AS alert
FROM (${sources/all_trips})
GROUP BY table_name, source_path
