WITH feeds AS (
  SELECT project_id, period, feed_id, body FROM project_feeds
  QUALIFY row_number() OVER (PARTITION BY project_id, period ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT project_id, period, CAST(i - 1 AS INTEGER) AS item_no,
  coalesce(items[i]->>'$.id_usuario', items[i]->>'$.usuario_id', '') AS "user",
  items[i]->>'$.fecha_inicio' AS start, items[i]->>'$.fecha_fin' AS "end",
  CAST(json_extract(items[i], '$.duracion_horas') AS DOUBLE) AS hours, items[i]->>'$.causa' AS cause
FROM (SELECT project_id, period, items, generate_subscripts(items, 1) AS i
      FROM (SELECT project_id, period, (CASE WHEN json_type(body, '$.servicio.incidentes') = 'ARRAY' THEN CAST(json_extract(body, '$.servicio.incidentes') AS JSON[]) ELSE CAST([] AS JSON[]) END) AS items FROM feeds))
