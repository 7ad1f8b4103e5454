SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean_value,
       stddev_samp(x) AS stddev_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT *, try_cast(value AS DOUBLE) AS x FROM (${sources/trip_cells}))
WHERE kind IN ('BIGINT', 'DOUBLE')
GROUP BY ALL
