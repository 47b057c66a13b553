WITH feeds AS (
  SELECT project_id, period, feed_id, body FROM project_feeds
  QUALIFY row_number() OVER (PARTITION BY project_id, period ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT project_id, period,
  len(list_filter(v, lambda x: x->>'$.estado' = 'DISPONIBLE')) AS disponible,
  len(list_filter(v, lambda x: x->>'$.estado' = 'INSTALADO')) AS instalado,
  len(list_filter(v, lambda x: x->>'$.estado' = 'RETIRADO')) AS retirado
FROM (SELECT project_id, period, (CASE WHEN json_type(body, '$.inventario_cpe') = 'ARRAY' THEN CAST(json_extract(body, '$.inventario_cpe') AS JSON[]) ELSE CAST([] AS JSON[]) END) AS v FROM feeds)
