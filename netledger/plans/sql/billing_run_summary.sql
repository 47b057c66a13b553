WITH latest_export AS (
  SELECT * FROM invoice_rows
  WHERE (file_modified_at, source_file) = (SELECT max((file_modified_at, source_file)) FROM invoice_rows)
)
SELECT count(*) AS rows, count(*) FILTER (WHERE upper(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ANULADO') AS void,
       count(*) FILTER (WHERE upper(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'PAGADO') AS paid,
       count(*) FILTER (WHERE upper(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) NOT IN ('ANULADO', 'PAGADO')) AS unpaid
FROM latest_export
