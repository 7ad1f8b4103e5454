WITH trips AS (${sources/metered_trips}), zones AS (${operators/zones}), lowest AS (
    SELECT vehicle_type, year, month, min(metric) AS lowest_metric
    FROM (${quality/validate}) GROUP BY ALL
), summarised AS (
    SELECT vehicle_type, year, month, sum(total_trips)::BIGINT AS counted
    FROM (${operators/summarise}) GROUP BY ALL
)
SELECT lowest.*, if(lowest_metric >= 0.9, 'published', 'held') AS decision,
       if(lowest_metric >= 0.9, counted, 0) AS visible_trips
FROM lowest LEFT JOIN summarised USING (vehicle_type, year, month)
