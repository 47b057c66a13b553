WITH seen AS (
  SELECT DISTINCT regexp_replace(regexp_replace(coalesce(CAST(CAST(v AS VARCHAR) AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS national_id
  FROM (SELECT unnest(CAST(json_extract(body, '$.cedulas_procesadas') AS VARCHAR[])) AS v FROM registry_docs)
),
new_rows AS (
  SELECT o.ord, o.order_id, regexp_replace(regexp_replace(coalesce(CAST(o.national_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS national_id FROM install_orders o
  WHERE o.source_file = (SELECT max(source_file) FROM install_orders) AND lower(regexp_replace(coalesce(CAST(o.kind AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'instalación' AND lower(regexp_replace(coalesce(CAST(o.status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'cerrado' AND lower(regexp_replace(coalesce(CAST(o.result AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'exitosa'
    AND regexp_replace(regexp_replace(coalesce(CAST(o.national_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') NOT IN (SELECT national_id FROM seen)
) SELECT national_id FROM seen UNION SELECT national_id FROM new_rows
