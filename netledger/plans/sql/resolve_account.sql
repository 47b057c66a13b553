WITH b AS (SELECT * FROM (WITH latest_export AS (
  SELECT * FROM invoice_rows
  WHERE (file_modified_at, source_file) = (SELECT max((file_modified_at, source_file)) FROM invoice_rows)
),
typed AS (
  SELECT ord, regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS client_id, regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS contract_id,
         regexp_replace(coalesce(CAST(due_first AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS due_first_t, regexp_replace(coalesce(CAST(due_second AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS due_second_t,
         (CASE WHEN regexp_full_match(regexp_replace(coalesce(CAST(issued_at AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(issued_at AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) WHEN regexp_full_match(regexp_replace(coalesce(CAST(issued_at AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(issued_at AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END) AS issued, (CASE WHEN regexp_full_match(regexp_replace(coalesce(CAST(due_first AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(due_first AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) WHEN regexp_full_match(regexp_replace(coalesce(CAST(due_first AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(due_first AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END) AS due1, (CASE WHEN regexp_full_match(regexp_replace(coalesce(CAST(due_second AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(due_second AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) WHEN regexp_full_match(regexp_replace(coalesce(CAST(due_second AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(due_second AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END) AS due2,
         regexp_replace(coalesce(CAST(details AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS details, upper(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS st, (CASE WHEN regexp_extract((CASE WHEN (length(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g')) - length(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', ''))) = 1 THEN replace(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', '') END), '-?[0-9]+(\.[0-9]+)?', 0) = '' THEN 0.0 ELSE coalesce(TRY_CAST(regexp_extract((CASE WHEN (length(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g')) - length(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', ''))) = 1 THEN replace(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(amount AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', '') END), '-?[0-9]+(\.[0-9]+)?', 0) AS DOUBLE), 0.0) END) AS amount_value,
         (CASE WHEN regexp_extract((CASE WHEN (length(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(balance AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g')) - length(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(balance AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', ''))) = 1 THEN replace(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(balance AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(balance AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', '') END), '-?[0-9]+(\.[0-9]+)?', 0) = '' THEN 0.0 ELSE coalesce(TRY_CAST(regexp_extract((CASE WHEN (length(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(balance AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g')) - length(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(balance AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', ''))) = 1 THEN replace(replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(balance AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), '.', ''), ',', '.') ELSE replace(regexp_replace(replace(replace(regexp_replace(coalesce(CAST(balance AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$', ''), 'COP', ''), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', '', 'g'), ',', '') END), '-?[0-9]+(\.[0-9]+)?', 0) AS DOUBLE), 0.0) END) AS balance_value
  FROM latest_export
),
typed2 AS (
  SELECT *, coalesce(nullif(regexp_extract(coalesce(details, ''), '([0-9]{4}-[0-9]{2})-[0-9]{2}', 1), ''), strftime(issued, '%Y-%m')) AS period, coalesce(issued, due1, due2) AS ref_date,
         st = 'PAGADO' AS is_paid
  FROM typed WHERE st <> 'ANULADO'
),
survivors AS (
  SELECT * FROM typed2
  QUALIFY row_number() OVER (PARTITION BY client_id, contract_id, period, due_first_t, due_second_t ORDER BY ord DESC) = 1
),
contracts AS (
  SELECT regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS contract_id, regexp_replace(coalesce(CAST(plan_name AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS plan, regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS contract_state, ord AS contract_ord
  FROM contract_snapshots
  WHERE source_file = (SELECT max(source_file) FROM contract_snapshots) AND upper(regexp_replace(coalesce(CAST(status AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'HABILITADO'
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') ORDER BY ord DESC) = 1
),
clients AS (
  SELECT regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS client_id, ord AS client_ord, unpaid_invoices, unpaid_balance
  FROM subscriber_snapshots
  WHERE source_file = (SELECT max(source_file) FROM subscriber_snapshots)
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') ORDER BY ord DESC) = 1
),
b AS (
  SELECT s.*, coalesce(k.plan, '') AS plan, coalesce(k.contract_state, '') AS contract_state, c.client_ord,
         c.unpaid_invoices, c.unpaid_balance
  FROM survivors s LEFT JOIN contracts k ON s.contract_id = k.contract_id
  LEFT JOIN clients c ON s.client_id = c.client_id
  WHERE s.client_id <> ''
)
SELECT ord, client_id, contract_id, plan, contract_state, client_ord FROM b)),
r AS (SELECT * FROM (SELECT ord, coalesce((CASE WHEN regexp_full_match(regexp_replace(coalesce(CAST(issued_at AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(issued_at AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) WHEN regexp_full_match(regexp_replace(coalesce(CAST(issued_at AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(issued_at AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END), (CASE WHEN regexp_full_match(regexp_replace(coalesce(CAST(due_first AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(due_first AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) WHEN regexp_full_match(regexp_replace(coalesce(CAST(due_first AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(due_first AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END), (CASE WHEN regexp_full_match(regexp_replace(coalesce(CAST(due_second AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(due_second AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) WHEN regexp_full_match(regexp_replace(coalesce(CAST(due_second AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_strptime(regexp_replace(coalesce(CAST(due_second AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END)) AS ref_date FROM invoice_rows)),
eidx AS (
  SELECT key, account_id FROM (
    SELECT lower(regexp_replace(coalesce(CAST(j.key AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS key, json_extract_string(j.value, '$') AS account_id, saved_at, registry_id
    FROM registry_docs, json_each(body, '$.indice_email') AS j
  ) QUALIFY row_number() OVER (PARTITION BY key ORDER BY saved_at DESC, registry_id DESC) = 1
),
nidx AS (
  SELECT key, account_id FROM (
    SELECT regexp_replace(coalesce(CAST(j.key AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS key, json_extract_string(j.value, '$') AS account_id, saved_at, registry_id
    FROM registry_docs, json_each(body, '$.indice_cedula') AS j
  ) QUALIFY row_number() OVER (PARTITION BY key ORDER BY saved_at DESC, registry_id DESC) = 1
),
ct AS (
  SELECT ck, email FROM (SELECT regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS ck, email, ord FROM contract_snapshots WHERE source_file = (SELECT max(source_file) FROM contract_snapshots))
  QUALIFY row_number() OVER (PARTITION BY ck ORDER BY ord DESC) = 1
),
clients AS (SELECT DISTINCT client_id, client_ord FROM b),
cands AS (
  SELECT c.client_id, lower(regexp_replace(coalesce(CAST(s.email AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS email, 0 AS p, CAST(NULL AS BOOLEAN) AS undated,
         CAST(NULL AS TIMESTAMP) AS rd, CAST(NULL AS BIGINT) AS o
  FROM clients c JOIN subscriber_snapshots s ON s.ord = c.client_ord
  UNION ALL
  SELECT b.client_id, lower(regexp_replace(coalesce(CAST(ct.email AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), 1, r.ref_date IS NULL, r.ref_date, b.ord
  FROM b JOIN r ON r.ord = b.ord JOIN ct ON ct.ck = b.contract_id
),
hits AS (
  SELECT c.client_id, c.email, e.account_id FROM cands c JOIN eidx e ON c.email = e.key WHERE c.email <> ''
  QUALIFY row_number() OVER (PARTITION BY c.client_id ORDER BY p, undated, rd, o) = 1
)
SELECT c.client_id, coalesce(h.account_id, n.account_id, 'SIN_ID') AS account_id, coalesce(h.email, '') AS email
FROM clients c LEFT JOIN hits h ON h.client_id = c.client_id
LEFT JOIN subscriber_snapshots s ON s.ord = c.client_ord
LEFT JOIN nidx n ON c.client_ord IS NOT NULL AND n.key = regexp_replace(regexp_replace(coalesce(CAST(s.national_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '')
