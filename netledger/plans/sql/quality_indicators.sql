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
)
SELECT f.project_id, f.period, u.activos > 0 AS applies,
  CASE WHEN u.activos > 0 THEN CAST(json_extract(f.body, '$.indicadores.disponibilidad') AS DOUBLE) END AS availability,
  CASE WHEN u.activos > 0 THEN CAST(json_extract(f.body, '$.indicadores.velocidad_bajada') AS DOUBLE) END AS download,
  CASE WHEN u.activos > 0 THEN CAST(json_extract(f.body, '$.indicadores.velocidad_subida') AS DOUBLE) END AS upload
FROM feeds f JOIN users u USING (project_id, period)
