WITH trips AS (${sources/metered_trips}), zones AS (${operators/zones})
SELECT * FROM (${operators/summarise})
