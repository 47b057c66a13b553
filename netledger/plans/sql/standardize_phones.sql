SELECT ord, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(CAST(phone AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', ''), '^\+', ''), '[ ()-]', '', 'g'), '^57([0-9]{10})$', '\1') AS phone, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(CAST(mobile AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', ''), '^\+', ''), '[ ()-]', '', 'g'), '^57([0-9]{10})$', '\1') AS mobile FROM subscriber_snapshots
