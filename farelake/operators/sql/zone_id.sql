-- Expression: the number that a lookup row's locationid stands for.
CASE WHEN regexp_full_match(locationid, ' *[0-9]+ *') THEN try_cast(trim(locationid) AS BIGINT) END
