SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY pickup_datetime, dropoff_datetime,
                          pulocationid, dolocationid, source_path)::INT AS row_no,
       pickup_datetime, dropoff_datetime, pulocationid, dolocationid, source_path
FROM (${sources/all_trips})
QUALIFY row_no <= 2
