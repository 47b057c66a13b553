SELECT ord, CASE
  WHEN regexp_replace(coalesce(CAST(phone AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') NOT IN ('', 'nan', 'None') THEN regexp_replace(coalesce(CAST(phone AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')
  WHEN regexp_replace(coalesce(CAST(mobile AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') NOT IN ('', 'nan', 'None') THEN regexp_replace(coalesce(CAST(mobile AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') ELSE '' END AS contact
FROM subscriber_snapshots
