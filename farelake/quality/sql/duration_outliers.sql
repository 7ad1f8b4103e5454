WITH timed AS (FROM (${sources/all_trips}) WHERE has_key), fences AS (
    SELECT pulocationid, dolocationid,
           quantile_cont(duration_seconds, 0.25) AS q1, quantile_cont(duration_seconds, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM timed GROUP BY pulocationid, dolocationid HAVING count(*) >= 8
)
SELECT table_name, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       duration_seconds, lower_fence, upper_fence
FROM timed JOIN fences USING (pulocationid, dolocationid)
WHERE duration_seconds NOT BETWEEN lower_fence AND upper_fence
