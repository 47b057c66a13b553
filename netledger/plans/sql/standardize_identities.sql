SELECT ord, lower(regexp_replace(coalesce(CAST(email AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS email,
  regexp_replace(CASE WHEN lower(regexp_replace(coalesce(CAST(national_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('nan', 'none') THEN '' ELSE regexp_replace(coalesce(CAST(national_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '\.0$', '') AS national_id
FROM subscriber_snapshots
