-- All positive durations of each route, among which an estimate's rank can be looked up.
SELECT pulocationid, dolocationid, list_sort(list(duration_seconds / 60)) AS minutes
FROM (${sources/all_trips})
WHERE has_route AND duration_seconds > 0
GROUP BY ALL
ORDER BY pulocationid, dolocationid
