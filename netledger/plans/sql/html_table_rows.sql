WITH bodies AS (
  SELECT page_id, flatten(list_transform(regexp_extract_all(html, '(?is)<tbody\b[^>]*>(.*?)</tbody>', 1),
                                         lambda b: regexp_extract_all(b, '(?is)<tr\b[^>]*>(.*?)</tr>', 1))) AS trs
  FROM listing_pages WHERE kind IN ('orders', 'tickets', 'invoices', 'inventory')
),
rows AS (
  SELECT page_id, CAST(i AS INTEGER) AS row_no,
         list_transform(regexp_extract_all(trs[i], '(?is)<td\b[^>]*>(.*?)</td>', 1), lambda c: regexp_replace(coalesce(CAST(replace(replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&') AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS cells
  FROM (SELECT page_id, trs, generate_subscripts(trs, 1) AS i FROM bodies)
)
SELECT page_id, row_no, cells FROM rows
