WITH bodies AS (
  SELECT page_id, flatten(list_transform(regexp_extract_all(html, '(?is)<tbody\b[^>]*>(.*?)</tbody>', 1),
                                         lambda b: regexp_extract_all(b, '(?is)<tr\b[^>]*>(.*?)</tr>', 1))) AS trs
  FROM listing_pages WHERE kind IN ('orders', 'tickets', 'invoices', 'inventory')
),
rows AS (
  SELECT page_id, CAST(i AS INTEGER) AS row_no,
         list_transform(regexp_extract_all(trs[i], '(?is)<td\b[^>]*>(.*?)</td>', 1), lambda c: regexp_replace(coalesce(CAST(replace(replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&') AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS cells
  FROM (SELECT page_id, trs, generate_subscripts(trs, 1) AS i FROM bodies)
),
listings AS (
  SELECT p.kind, r.page_id, r.row_no, r.cells[1] AS id, r.cells[2] AS client,
    map(['id', 'client', 'created', 'completed', 'technician', 'serial'], list_slice(r.cells, 1, 6)) AS fields, p.fetched_at
  FROM rows r JOIN listing_pages p USING (page_id) WHERE p.kind = 'orders' AND len(r.cells) >= 6
  UNION ALL
  SELECT p.kind, r.page_id, r.row_no, r.cells[1] AS id, r.cells[2] AS client,
    map(['id', 'client', 'type', 'subject', 'created', 'state', 'priority'], list_slice(r.cells, 1, 7)) AS fields, p.fetched_at
  FROM rows r JOIN listing_pages p USING (page_id) WHERE p.kind = 'tickets' AND len(r.cells) >= 7
  UNION ALL
  SELECT p.kind, r.page_id, r.row_no, r.cells[1] AS id, r.cells[2] AS client,
    map(['id', 'client', 'issued', 'amount', 'payment_state'], list_slice(r.cells, 1, 5)) AS fields, p.fetched_at
  FROM rows r JOIN listing_pages p USING (page_id) WHERE p.kind = 'invoices' AND len(r.cells) >= 5
)
SELECT kind, page_id, row_no, id, client, fields FROM listings
