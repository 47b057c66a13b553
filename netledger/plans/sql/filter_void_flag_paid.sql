SELECT ord, upper(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'PAGADO' AS is_paid FROM invoice_rows WHERE upper(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) <> 'ANULADO'
