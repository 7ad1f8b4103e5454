WITH daily AS (
    SELECT table_name, pickup_datetime::DATE AS pickup_date, count(*)::DOUBLE AS row_count,
           count(passenger_count) / count(*) AS passenger_completeness
    FROM (${sources/metered_batches})
    WHERE strftime(pickup_datetime, '%Y%m') = year || month
    GROUP BY ALL
)
SELECT *,
       CASE WHEN count(*) OVER past >= 7 THEN avg(metric) OVER past END AS baseline_mean,
       CASE WHEN count(*) OVER past >= 7 THEN stddev_samp(metric) OVER past END AS baseline_stddev,
       coalesce(abs(metric - baseline_mean) > 3 * baseline_stddev + 1e-9, false) AS alert
FROM daily UNPIVOT (metric FOR metric_name IN (row_count, passenger_completeness))
WINDOW past AS (PARTITION BY table_name, metric_name ORDER BY pickup_date
                RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
