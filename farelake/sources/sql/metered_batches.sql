-- The yellow and green trips that have a batch.
SELECT * FROM (${sources/metered_trips}) WHERE year IS NOT NULL
