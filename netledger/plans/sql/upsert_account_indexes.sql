WITH seen AS (
  SELECT DISTINCT regexp_replace(regexp_replace(coalesce(CAST(v AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS nid
  FROM (SELECT unnest(CAST(json_extract(body, '$.cedulas_procesadas') AS VARCHAR[])) AS v FROM registry_docs)
),
new_rows AS (
  SELECT ord, order_id, regexp_replace(regexp_replace(coalesce(CAST(national_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS nid, regexp_replace(regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS cl, regexp_replace(regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS ck
  FROM install_orders
  WHERE source_file = (SELECT max(source_file) FROM install_orders) AND lower(regexp_replace(coalesce(CAST(kind AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'instalación' AND lower(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'cerrado'
    AND lower(regexp_replace(coalesce(CAST(result AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'exitosa' AND regexp_replace(regexp_replace(coalesce(CAST(national_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') NOT IN (SELECT nid FROM seen)
),
last AS (SELECT coalesce(max(CAST(json_extract(body, '$.ultimo_id_cuenta') AS BIGINT)), 0) AS last_no FROM registry_docs),
acc AS (
  SELECT n.*, (SELECT last_no FROM last) + row_number() OVER (ORDER BY ord) AS account_no FROM new_rows n
),
acc2 AS (SELECT *, printf('A %06d', account_no) AS account_id FROM acc),
cl AS (
  SELECT cl, email FROM (SELECT regexp_replace(regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS cl, email, ord FROM subscriber_snapshots WHERE source_file = (SELECT max(source_file) FROM subscriber_snapshots))
  QUALIFY row_number() OVER (PARTITION BY cl ORDER BY ord DESC) = 1
),
ct AS (
  SELECT ck, email FROM (SELECT regexp_replace(regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS ck, email, ord FROM contract_snapshots WHERE source_file = (SELECT max(source_file) FROM contract_snapshots))
  QUALIFY row_number() OVER (PARTITION BY ck ORDER BY ord DESC) = 1
),
new_entries AS (
  SELECT 'email' AS kind, coalesce(nullif(lower(regexp_replace(coalesce(CAST(cl.email AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), ''), lower(regexp_replace(coalesce(CAST(ct.email AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'))) AS key, account_id, account_no
  FROM acc2 LEFT JOIN cl ON acc2.cl = cl.cl LEFT JOIN ct ON acc2.ck = ct.ck
  UNION ALL
  SELECT 'national_id', nid, account_id, account_no FROM acc2
),
old_entries AS (
  SELECT 'email' AS kind, lower(regexp_replace(coalesce(CAST(j.key AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS key, json_extract_string(j.value, '$') AS account_id, saved_at, registry_id
  FROM registry_docs, json_each(body, '$.indice_email') AS j
  UNION ALL
  SELECT 'national_id', regexp_replace(regexp_replace(coalesce(CAST(j.key AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', ''), json_extract_string(j.value, '$'), saved_at, registry_id
  FROM registry_docs, json_each(body, '$.indice_cedula') AS j
),
entries AS (
  SELECT kind, key, account_id, 1 AS is_new, account_no, CAST(NULL AS TIMESTAMP) AS saved_at, CAST(NULL AS BIGINT) AS registry_id FROM new_entries
  UNION ALL
  SELECT kind, key, account_id, 0, NULL, saved_at, registry_id FROM old_entries
)
SELECT kind, key, account_id FROM entries WHERE lower(key) NOT IN ('', 'nan', 'none')
QUALIFY row_number() OVER (PARTITION BY kind, key ORDER BY is_new DESC, account_no DESC NULLS LAST, saved_at DESC, registry_id DESC, account_id DESC) = 1
