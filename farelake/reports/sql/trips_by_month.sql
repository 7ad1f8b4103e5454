SELECT puborough AS pickup_borough, year || '-' || month AS year_month,
       sum(total_trips)::BIGINT AS total_trips
FROM (${plans/metered_summary})
GROUP BY ALL
ORDER BY 2, 3 DESC, 1 NULLS LAST
