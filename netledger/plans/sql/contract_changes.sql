WITH files AS (SELECT source_file, row_number() OVER (ORDER BY source_file DESC) AS rk FROM (SELECT DISTINCT source_file FROM contract_snapshots)),
new_rows AS (
  SELECT contract_key, regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS status, CASE lower(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) WHEN 'suspendido' THEN 'SUSPENDIDO' WHEN 'suspended' THEN 'SUSPENDIDO' WHEN 'disabled' THEN 'SUSPENDIDO' WHEN 'retirado' THEN 'RETIRADO' ELSE 'OPERATIVO' END AS service FROM (
    SELECT *, regexp_replace(regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS contract_key FROM contract_snapshots
    WHERE source_file = (SELECT source_file FROM files WHERE rk = 1)
  ) WHERE contract_key <> ''
  QUALIFY row_number() OVER (PARTITION BY contract_key ORDER BY ord DESC) = 1
),
old_rows AS (
  SELECT contract_key, regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS status, CASE lower(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) WHEN 'suspendido' THEN 'SUSPENDIDO' WHEN 'suspended' THEN 'SUSPENDIDO' WHEN 'disabled' THEN 'SUSPENDIDO' WHEN 'retirado' THEN 'RETIRADO' ELSE 'OPERATIVO' END AS service FROM (
    SELECT *, regexp_replace(regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS contract_key FROM contract_snapshots
    WHERE source_file = (SELECT source_file FROM files WHERE rk = 2)
  ) WHERE contract_key <> ''
  QUALIFY row_number() OVER (PARTITION BY contract_key ORDER BY ord DESC) = 1
)
SELECT * FROM (
  SELECT coalesce(o.contract_key, n.contract_key) AS contract_id,
    CASE WHEN o.contract_key IS NULL THEN 'added' WHEN n.contract_key IS NULL THEN 'removed'
         WHEN upper(o.status) <> upper(n.status) THEN 'status_changed' END AS change,
    o.status AS old_status, n.status AS new_status, o.service AS old_service, n.service AS new_service
  FROM old_rows o FULL OUTER JOIN new_rows n ON o.contract_key = n.contract_key
) WHERE change IS NOT NULL
