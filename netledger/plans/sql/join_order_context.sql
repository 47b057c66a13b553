WITH o AS (SELECT ord, regexp_replace(regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS ck, regexp_replace(regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS cl FROM install_orders WHERE source_file = (SELECT max(source_file) FROM install_orders)),
k AS (SELECT ord, regexp_replace(regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS ck FROM contract_snapshots WHERE source_file = (SELECT max(source_file) FROM contract_snapshots)
  AND regexp_replace(regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') <> ''),
c AS (SELECT ord, regexp_replace(regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS cl FROM subscriber_snapshots WHERE source_file = (SELECT max(source_file) FROM subscriber_snapshots)
  AND regexp_replace(regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') <> '')
SELECT o.ord AS order_ord, k.ord AS contract_ord, c.ord AS client_ord
FROM o LEFT JOIN k ON o.ck = k.ck LEFT JOIN c ON o.cl = c.cl
