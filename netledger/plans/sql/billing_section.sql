WITH feeds AS (
  SELECT project_id, period, feed_id, body FROM project_feeds
  QUALIFY row_number() OVER (PARTITION BY project_id, period ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT project_id, period,
  CASE WHEN is_obj AND regexp_replace(coalesce(CAST(f->>'$.periodo' AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '' THEN f->>'$.periodo' ELSE period END AS billed_period,
  CASE WHEN is_obj THEN coalesce(CAST(f->>'$.usuarios_facturados' AS BIGINT), 0) ELSE 0 END AS users_billed,
  CASE WHEN is_obj THEN coalesce(CAST(f->>'$.valor_total' AS DOUBLE), 0) ELSE 0 END AS total_value
FROM (SELECT project_id, period, json_extract(body, '$.facturacion') AS f,
             coalesce(json_type(body, '$.facturacion') = 'OBJECT', false) AS is_obj FROM feeds)
