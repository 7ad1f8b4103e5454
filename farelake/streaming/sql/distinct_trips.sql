SELECT DISTINCT * EXCLUDE (source_path) FROM yellow_trips
