WITH feeds AS (
  SELECT project_id, period, feed_id, body FROM project_feeds
  QUALIFY row_number() OVER (PARTITION BY project_id, period ORDER BY received_at DESC, feed_id DESC) = 1
),
users AS (
  SELECT project_id, period, len(u) AS total,
    len(list_filter(u, lambda x: x->>'$.estado' = 'ACTIVO')) AS activos,
    len(list_filter(u, lambda x: x->>'$.estado' = 'SUSPENDIDO')) AS suspendidos,
    len(list_filter(u, lambda x: x->>'$.estado' = 'RETIRADO')) AS retirados,
    len(list_filter(u, lambda x: x->>'$.estado' = 'SUSTITUTO')) AS sustitutos,
    len(list_filter(u, lambda x: x->>'$.estado' = 'PENDIENTE_INSTALACION')) AS pendientes_instalacion
  FROM (SELECT project_id, period, (CASE WHEN json_type(body, '$.usuarios') = 'ARRAY' THEN CAST(json_extract(body, '$.usuarios') AS JSON[]) ELSE CAST([] AS JSON[]) END) AS u FROM feeds)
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
),
n AS (SELECT project_id, period, count(*) AS installed FROM installs GROUP BY ALL)
SELECT u.project_id, u.period,
  'Durante el periodo reportado se registran ' || u.total || ' usuarios en el sistema, de los cuales ' || u.activos
  || ' se encuentran activos, ' || u.suspendidos || ' suspendidos y ' || u.retirados || ' retirados. Se realizaron '
  || coalesce(n.installed, 0) || ' instalaciones en el periodo. '
  || CASE WHEN u.activos = 0 THEN 'El proyecto se encuentra en fase de implementación y alistamiento operativo.'
          ELSE 'El proyecto se encuentra en fase operativa con usuarios activos.' END AS summary
FROM users u LEFT JOIN n USING (project_id, period)
