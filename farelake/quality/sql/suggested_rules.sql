WITH cells AS (
    SELECT *, regexp_extract(source_path, 'year=([0-9]{4})/month=[0-9]{2}', 1) AS year,
           CASE WHEN kind IN ('BIGINT', 'DOUBLE') THEN value::DOUBLE END AS number
    FROM (${sources/trip_cells})
    WHERE table_name IN ('yellow_trips', 'green_trips') AND year <> ''
), learned AS (
    SELECT table_name, column_name, kind, (100 * count(value) // count(*)) / 100 AS share,
           min(number) AS smallest,
           list_sort(list(DISTINCT value) FILTER (value IS NOT NULL)) AS codes
    FROM cells WHERE year < '2024' GROUP BY ALL
), rules AS (
    SELECT table_name, column_name, 'complete' AS rule_kind, share AS threshold,
           NULL::VARCHAR[] AS allowed_values
    FROM learned
    UNION ALL SELECT table_name, column_name, 'non_negative', 1, NULL
    FROM learned WHERE smallest >= 0
    UNION ALL SELECT table_name, column_name, 'contained_in', 1, codes
    FROM learned WHERE kind IN ('VARCHAR', 'BIGINT') AND len(codes) BETWEEN 1 AND 10
)
SELECT rules.*,
       count(year) FILTER (CASE rule_kind
           WHEN 'complete' THEN value IS NOT NULL
           WHEN 'non_negative' THEN coalesce(number >= 0, true)
           ELSE coalesce(list_contains(allowed_values, value), true) END
       ) / nullif(count(year), 0) AS test_metric,
       coalesce(test_metric >= threshold, false) AS holds
FROM rules LEFT JOIN (FROM cells WHERE year >= '2024') USING (table_name, column_name)
GROUP BY table_name, column_name, rule_kind, threshold, allowed_values
