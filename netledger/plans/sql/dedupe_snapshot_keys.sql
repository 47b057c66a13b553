SELECT 'contract_snapshots' AS table_name, regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS key, max(ord) AS ord
FROM contract_snapshots WHERE source_file = (SELECT max(source_file) FROM contract_snapshots) GROUP BY 2
UNION ALL
SELECT 'subscriber_snapshots', regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), max(ord)
FROM subscriber_snapshots WHERE source_file = (SELECT max(source_file) FROM subscriber_snapshots) GROUP BY 2
