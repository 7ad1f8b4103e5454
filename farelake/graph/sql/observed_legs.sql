SELECT pulocationid AS origin_id, dolocationid AS destination_id,
       list(duration_seconds ORDER BY duration_seconds)[(count(*) + 1) // 2] AS seconds
FROM (${sources/all_trips})
WHERE pulocationid <> dolocationid AND duration_seconds > 0
GROUP BY ALL
HAVING count(*) >= 3
