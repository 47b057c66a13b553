WITH exports AS (
  SELECT source_file, row_number() OVER (ORDER BY source_file) AS n FROM (SELECT DISTINCT source_file FROM subscriber_snapshots)
),
identities AS (SELECT DISTINCT ON (ord) * FROM {{standardize_identities}}),
phones AS (SELECT DISTINCT ON (ord) * FROM {{standardize_phones}}),
clients AS (
  SELECT regexp_replace(regexp_replace(coalesce(CAST(s.client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS client_id, n, s.source_file,
         {'address': regexp_replace(coalesce(CAST(s.address AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 'email': i.email, 'mobile': p.mobile,
          'name': regexp_replace(coalesce(CAST(s.name AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 'national_id': i.national_id, 'phone': p.phone} AS f
  FROM subscriber_snapshots s JOIN exports USING (source_file) JOIN identities i USING (ord) JOIN phones p USING (ord)
  WHERE regexp_replace(regexp_replace(coalesce(CAST(s.client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') <> ''
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(regexp_replace(coalesce(CAST(s.client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', ''), s.source_file ORDER BY s.ord DESC) = 1
),
-- Rows of one run keep the difference between the export's number and their place among the client's rows with these fields.
runs AS (SELECT *, n - row_number() OVER (PARTITION BY client_id, f ORDER BY n) AS run FROM clients),
versions AS (
  SELECT client_id, f, min(source_file) AS first_export, max(source_file) AS last_export FROM runs GROUP BY client_id, f, run
),
ordered AS (
  SELECT *, row_number() OVER w AS version, lag(f) OVER w AS b FROM versions WINDOW w AS (PARTITION BY client_id ORDER BY first_export)
)
SELECT client_id, CAST(version AS INTEGER) AS version, first_export, last_export,
       last_export = (SELECT max(source_file) FROM exports) AS current, f.name, f.national_id, f.email, f.phone, f.mobile, f.address,
       CASE WHEN b IS NULL THEN '' ELSE concat_ws(', ', CASE WHEN b.address <> f.address THEN 'address' END, CASE WHEN b.email <> f.email THEN 'email' END, CASE WHEN b.mobile <> f.mobile THEN 'mobile' END, CASE WHEN b.name <> f.name THEN 'name' END, CASE WHEN b.national_id <> f.national_id THEN 'national_id' END, CASE WHEN b.phone <> f.phone THEN 'phone' END) END AS changed
FROM ordered
