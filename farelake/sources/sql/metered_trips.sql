-- The yellow and green trips, misfiled ones included.
SELECT * FROM (${sources/all_trips}) WHERE table_name IN ('yellow_trips', 'green_trips')
