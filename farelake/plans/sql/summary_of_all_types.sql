WITH trips AS (${sources/all_trips}), zones AS (${operators/zones})
SELECT * FROM (${operators/summarise})
