SELECT ord, CASE WHEN contains(k, 'IMPAG') OR contains(k, 'VENC') OR contains(k, 'PEND') OR contains(k, 'ANUL') OR contains(k, 'CANCEL') OR contains(k, 'MORA') OR contains(k, 'DEUDA') THEN false WHEN contains(k, 'PAG') OR contains(k, 'COBR') OR contains(k, 'PAID') OR contains(k, 'SALD') THEN true END AS paid_class
FROM (SELECT ord, trim(regexp_replace(upper(regexp_replace(strip_accents(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '[^\x00-\x7F]', '', 'g')), '[^A-Z0-9]+', ' ', 'g')) AS k FROM invoice_rows)
