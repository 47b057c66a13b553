SELECT ord, contract_id FROM contract_snapshots
WHERE source_file = (SELECT max(source_file) FROM contract_snapshots) AND upper(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'HABILITADO'
