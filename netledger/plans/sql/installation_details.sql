WITH feeds AS (
  SELECT project_id, period, feed_id, body FROM project_feeds
  QUALIFY row_number() OVER (PARTITION BY project_id, period ORDER BY received_at DESC, feed_id DESC) = 1
),
inst AS (
  SELECT project_id, period, CAST(i - 1 AS INTEGER) AS item_no, items[i] AS it
  FROM (SELECT project_id, period, items, generate_subscripts(items, 1) AS i
        FROM (SELECT project_id, period, (CASE WHEN json_type(body, '$.instalaciones') = 'ARRAY' THEN CAST(json_extract(body, '$.instalaciones') AS JSON[]) ELSE CAST([] AS JSON[]) END) AS items FROM feeds))
),
installs AS (
  SELECT project_id, period, item_no, it->>'$.id_usuario' AS id_usuario, it->>'$.fecha_instalacion' AS fecha_instalacion,
    it->>'$.cpe.serial' AS serial, coalesce(it->>'$.cpe.marca', '') AS marca, coalesce(it->>'$.cpe.modelo', '') AS modelo,
    CAST(coalesce(json_array_length(it, '$.documentos.soporte_instalacion'), 0) AS INTEGER) AS evidence_files
  FROM inst
  WHERE regexp_replace(coalesce(CAST(it->>'$.id_usuario' AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '' AND regexp_replace(coalesce(CAST(it->>'$.fecha_instalacion' AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '' AND regexp_replace(coalesce(CAST(it->>'$.cpe.serial' AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
)
SELECT * FROM installs
