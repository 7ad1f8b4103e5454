-- The quality report, but for its free-text messages.
WITH trips AS (${sources/all_trips}), zones AS (${operators/zones})
SELECT * EXCLUDE (checked_rows) FROM (${quality/validate})
