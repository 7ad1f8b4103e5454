SELECT table_name, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       abs(cents) AS amount_cents, count(*) FILTER (cents < 0) AS refunds,
       count(*) FILTER (cents > 0) AS charges, greatest(refunds - charges, 0) AS open_refunds
FROM (
    SELECT *, round(total_amount::VARCHAR::DECIMAL(38, 18) * 100)::BIGINT AS cents
    FROM (${sources/metered_trips}) WHERE has_key)
GROUP BY table_name, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, amount_cents
HAVING refunds > 0
