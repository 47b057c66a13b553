SELECT project_id, period, feed_id, versions FROM (
  SELECT project_id, period, feed_id, count(*) OVER (PARTITION BY project_id, period) AS versions,
    row_number() OVER (PARTITION BY project_id, period ORDER BY received_at DESC, feed_id DESC) AS rn
  FROM project_feeds
) WHERE rn = 1
