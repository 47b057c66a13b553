WITH feeds AS (
  SELECT project_id, period, feed_id, body FROM project_feeds
  QUALIFY row_number() OVER (PARTITION BY project_id, period ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT project_id, period, CAST(i - 1 AS INTEGER) AS item_no,
  CASE WHEN regexp_replace(coalesce(CAST(items[i]->>'$.serial' AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '' THEN items[i]->>'$.serial' ELSE coalesce(items[i]->>'$.numero_serie', '') END AS serial,
  coalesce(items[i]->>'$.marca', '') AS marca, coalesce(items[i]->>'$.modelo', '') AS modelo,
  coalesce(items[i]->>'$.estado', '') AS estado,
  CASE WHEN regexp_replace(coalesce(CAST(items[i]->>'$.fecha_asignacion' AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '' THEN items[i]->>'$.fecha_asignacion' ELSE coalesce(items[i]->>'$.fecha_instalacion', '') END AS assigned
FROM (SELECT project_id, period, items, generate_subscripts(items, 1) AS i
      FROM (SELECT project_id, period, (CASE WHEN json_type(body, '$.inventario_cpe') = 'ARRAY' THEN CAST(json_extract(body, '$.inventario_cpe') AS JSON[]) ELSE CAST([] AS JSON[]) END) AS items FROM feeds))
