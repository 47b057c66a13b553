WITH latest_export AS (
  SELECT * FROM invoice_rows
  WHERE (file_modified_at, source_file) = (SELECT max((file_modified_at, source_file)) FROM invoice_rows)
) SELECT ord, source_file FROM latest_export
