WITH idx AS (
  SELECT key, account_id FROM (
    SELECT lower(regexp_replace(j.key, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS key, json_extract_string(j.value, '$') AS account_id, saved_at, registry_id
    FROM registry_docs, json_each(body, '$.indice_email') AS j
  ) QUALIFY row_number() OVER (PARTITION BY key ORDER BY saved_at DESC, registry_id DESC) = 1
),
t AS (
  SELECT ord, regexp_replace(coalesce(CAST(ticket_no AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS ticket_no, lower(regexp_replace(coalesce(CAST(email AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS ek, CASE WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'sin servicio' THEN 'disponibilidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'servicio intermitente' THEN 'disponibilidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'disponibilidad' THEN 'disponibilidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'caída de servicio' THEN 'disponibilidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'lentitud' THEN 'velocidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'velocidad' THEN 'velocidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'velocidad baja' THEN 'velocidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'baja velocidad' THEN 'velocidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'falla en red' THEN 'falla_cpe' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'falla cpe' THEN 'falla_cpe' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'falla en red interna' THEN 'falla_cpe' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'falla equipo' THEN 'falla_cpe' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'soporte técnico' THEN 'falla_cpe' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'traslado' THEN 'traslado' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'solicitud de traslado' THEN 'traslado' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'cambio de dirección' THEN 'traslado' ELSE 'disponibilidad' END AS category,
         CAST((CASE WHEN dd IS NULL THEN 0
  WHEN (year(dd) - 2025) * 12 + month(dd) - 11 BETWEEN 1 AND 24 THEN (year(dd) - 2025) * 12 + month(dd) - 11 ELSE 0 END) AS INTEGER) AS month
  FROM (SELECT *, try_strptime(regexp_extract(coalesce(created_at, ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}', 0), '%d/%m/%Y') AS dd FROM ticket_exports)
),
e AS (
  SELECT t.*, CASE WHEN t.ek = '' THEN '' ELSE coalesce(idx.account_id, '') END AS account_id
  FROM t LEFT JOIN idx ON t.ek = idx.key
)
SELECT ord, account_id <> '' AND month <> 0 AS kept, account_id = '' AS no_account, month = 0 AS out_of_range FROM e
