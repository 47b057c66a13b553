SELECT ord, (CASE WHEN regexp_extract((CASE WHEN (length(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g')) - length(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', ''))) = 1 THEN replace(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', '') END), '-?[0-9]+(\.[0-9]+)?', 0) = '' THEN 0.0 ELSE coalesce(TRY_CAST(regexp_extract((CASE WHEN (length(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g')) - length(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', ''))) = 1 THEN replace(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', '') END), '-?[0-9]+(\.[0-9]+)?', 0) AS DOUBLE), 0.0) END) AS amount FROM invoice_rows
