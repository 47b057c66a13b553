WITH feeds AS (
  SELECT project_id, period, feed_id, body FROM project_feeds
  QUALIFY row_number() OVER (PARTITION BY project_id, period ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT project_id, period, len(p) AS total, len(list_filter(p, lambda x: json_type(x) = 'OBJECT')) AS detailed
FROM (SELECT project_id, period, (CASE WHEN json_type(body, '$.pqrs') = 'ARRAY' THEN CAST(json_extract(body, '$.pqrs') AS JSON[]) ELSE CAST([] AS JSON[]) END) AS p FROM feeds)
