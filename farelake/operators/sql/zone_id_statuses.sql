SELECT *,
       CASE WHEN zone_id IS NULL THEN 'bad'
            WHEN count(*) OVER (PARTITION BY zone_id) > 1 THEN 'repeated'
            ELSE 'ok' END AS id_status
FROM (${operators/zones})
