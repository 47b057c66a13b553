WITH idx AS (
  SELECT key, account_id FROM (
    SELECT lower(regexp_replace(coalesce(CAST(j.key AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS key, json_extract_string(j.value, '$') AS account_id, saved_at, registry_id
    FROM registry_docs, json_each(body, '$.indice_email') AS j
  ) QUALIFY row_number() OVER (PARTITION BY key ORDER BY saved_at DESC, registry_id DESC) = 1
),
t AS (
  SELECT ord, regexp_replace(coalesce(CAST(ticket_no AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS ticket_no, lower(regexp_replace(coalesce(CAST(email AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS ek, CASE lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) WHEN 'sin servicio' THEN 'disponibilidad' WHEN 'servicio intermitente' THEN 'disponibilidad' WHEN 'disponibilidad' THEN 'disponibilidad' WHEN 'caída de servicio' THEN 'disponibilidad' WHEN 'lentitud' THEN 'velocidad' WHEN 'velocidad' THEN 'velocidad' WHEN 'velocidad baja' THEN 'velocidad' WHEN 'baja velocidad' THEN 'velocidad' WHEN 'falla en red' THEN 'falla_cpe' WHEN 'falla cpe' THEN 'falla_cpe' WHEN 'falla en red interna' THEN 'falla_cpe' WHEN 'falla equipo' THEN 'falla_cpe' WHEN 'soporte técnico' THEN 'falla_cpe' WHEN 'traslado' THEN 'traslado' WHEN 'solicitud de traslado' THEN 'traslado' WHEN 'cambio de dirección' THEN 'traslado' ELSE 'disponibilidad' END AS category,
    CAST(CASE WHEN dd IS NULL THEN 0
              WHEN (year(dd) - 2025) * 12 + month(dd) - 11 BETWEEN 1 AND 24 THEN (year(dd) - 2025) * 12 + month(dd) - 11
              ELSE 0 END AS INTEGER) AS month
  FROM (SELECT *, try_strptime(regexp_extract(coalesce(created_at, ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}', 0), '%d/%m/%Y') AS dd
        FROM ticket_exports)
),
e AS (
  SELECT t.*, CASE WHEN t.ek = '' THEN '' ELSE coalesce(idx.account_id, '') END AS account_id FROM t LEFT JOIN idx ON t.ek = idx.key
),
kept AS (SELECT * FROM e WHERE account_id <> '' AND month <> 0),
lists AS (
  SELECT account_id, month, category, string_agg(ticket_no, ', ' ORDER BY ord) AS tickets FROM kept GROUP BY ALL
  UNION ALL
  SELECT account_id, month, 'pqr', string_agg(ticket_no, ', ' ORDER BY ord) FROM kept GROUP BY account_id, month
),
universe AS (
  SELECT account_id, CAST(row_number() OVER (ORDER BY grp, account_id) AS INTEGER) AS position FROM (
    SELECT DISTINCT 0 AS grp, account_id FROM idx WHERE regexp_replace(coalesce(CAST(account_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
    UNION ALL
    SELECT DISTINCT 1, account_id FROM lists WHERE account_id NOT IN (SELECT account_id FROM idx WHERE regexp_replace(coalesce(CAST(account_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '')
  )
)
SELECT a.account_id,
  [coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 1 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 2 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 3 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 4 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 5 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 6 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 7 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 8 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 9 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 10 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 11 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 12 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 13 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 14 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 15 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 16 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 17 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 18 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 19 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 20 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 21 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 22 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 23 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'pqr' AND l.month = 24 THEN l.tickets END), '')] AS pqr,
  [coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 1 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 2 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 3 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 4 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 5 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 6 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 7 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 8 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 9 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 10 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 11 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 12 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 13 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 14 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 15 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 16 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 17 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 18 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 19 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 20 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 21 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 22 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 23 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'disponibilidad' AND l.month = 24 THEN l.tickets END), '')] AS disponibilidad,
  [coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 1 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 2 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 3 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 4 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 5 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 6 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 7 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 8 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 9 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 10 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 11 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 12 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 13 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 14 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 15 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 16 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 17 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 18 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 19 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 20 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 21 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 22 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 23 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'velocidad' AND l.month = 24 THEN l.tickets END), '')] AS velocidad,
  [coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 1 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 2 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 3 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 4 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 5 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 6 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 7 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 8 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 9 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 10 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 11 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 12 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 13 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 14 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 15 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 16 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 17 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 18 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 19 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 20 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 21 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 22 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 23 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'falla_cpe' AND l.month = 24 THEN l.tickets END), '')] AS falla_cpe,
  [coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 1 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 2 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 3 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 4 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 5 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 6 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 7 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 8 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 9 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 10 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 11 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 12 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 13 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 14 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 15 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 16 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 17 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 18 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 19 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 20 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 21 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 22 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 23 THEN l.tickets END), ''), coalesce(max(CASE WHEN l.category = 'traslado' AND l.month = 24 THEN l.tickets END), '')] AS traslado
FROM universe a LEFT JOIN lists l ON a.account_id = l.account_id
GROUP BY a.account_id
