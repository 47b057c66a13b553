WITH docs AS (SELECT registry_id, body FROM registry_docs)
SELECT registry_id, 'seen' AS kind, CAST(v AS VARCHAR) AS key, '' AS value
FROM (SELECT registry_id, unnest(CAST(json_extract(body, '$.cedulas_procesadas') AS VARCHAR[])) AS v FROM docs)
UNION ALL
SELECT registry_id, 'serial', j.key, json_extract_string(j.value, '$')
FROM docs, json_each(body, '$.seriales_cpe') AS j
UNION ALL
SELECT registry_id, 'email', lower(regexp_replace(j.key, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), json_extract_string(j.value, '$')
FROM docs, json_each(body, '$.indice_email') AS j
UNION ALL
SELECT registry_id, 'national_id', regexp_replace(j.key, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), json_extract_string(j.value, '$')
FROM docs, json_each(body, '$.indice_cedula') AS j
UNION ALL
SELECT registry_id, 'counter', '', CAST(coalesce(CAST(json_extract(body, '$.ultimo_id_cuenta') AS BIGINT), 0) AS VARCHAR)
FROM docs
