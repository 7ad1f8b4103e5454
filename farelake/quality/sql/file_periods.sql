WITH months AS (
    SELECT table_name, source_path, year || '-' || month AS filed_month,
           strftime(dropoff_datetime, '%Y-%m') AS likely_month, count(*) AS trips
    FROM (${sources/all_trips}) GROUP BY ALL
)
SELECT table_name, source_path, (sum(trips) OVER file)::BIGINT AS row_count,
       filed_month, likely_month,
       CASE WHEN likely_month IS NOT NULL THEN trips / row_count END AS likely_share,
       CASE WHEN likely_month IS NULL THEN 'undated' WHEN filed_month IS NULL THEN 'misfiled'
            WHEN filed_month <> likely_month THEN 'wrong_month' ELSE 'ok' END AS status
FROM months
WINDOW file AS (PARTITION BY table_name, source_path)
QUALIFY row_number() OVER (file ORDER BY likely_month IS NULL, trips DESC, likely_month) = 1
