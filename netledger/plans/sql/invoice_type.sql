SELECT ord, regexp_replace(coalesce(CAST(invoice_type AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS billing_type FROM invoice_rows
