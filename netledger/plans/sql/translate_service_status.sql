SELECT ord, CASE WHEN lower(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('suspendido', 'suspended', 'disabled') THEN 'SUSPENDIDO'
  WHEN lower(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'retirado' THEN 'RETIRADO' ELSE 'OPERATIVO' END AS service_status FROM contract_snapshots
