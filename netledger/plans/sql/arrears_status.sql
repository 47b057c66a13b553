WITH latest_export AS (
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
),
per_client AS (
  SELECT client_id,
         count(*) AS invoices,
         count(*) FILTER (WHERE is_paid) AS paid_invoices,
         coalesce(sum(CAST(amount_value AS DECIMAL(38,8))) FILTER (WHERE is_paid), 0) AS total_paid,
         arg_max(is_paid, ((ref_date IS NULL), ref_date, ord)) AS latest_paid,
         arg_max(ord, ((ref_date IS NULL), ref_date, ord)) AS latest_ord,
         arg_max(contract_id, ((ref_date IS NULL), ref_date, ord)) AS main_contract,
         arg_max(issued, ((ref_date IS NULL), ref_date, ord)) FILTER (WHERE issued IS NOT NULL) AS last_issued,
         arg_max(due1, ((ref_date IS NULL), ref_date, ord)) FILTER (WHERE due1 IS NOT NULL) AS last_due1,
         arg_max(due2, ((ref_date IS NULL), ref_date, ord)) FILTER (WHERE due2 IS NOT NULL) AS last_due2
  FROM b GROUP BY client_id
)
SELECT client_id, (CASE WHEN latest_paid THEN 'AL DÍA'
      WHEN last_due2 IS NOT NULL AND DATE '2026-04-30' > CAST(last_due2 AS DATE) + 5 THEN 'EN MORA'
      WHEN last_due2 IS NOT NULL AND DATE '2026-04-30' > CAST(last_due2 AS DATE) THEN 'ALERTA'
      WHEN last_due2 IS NOT NULL THEN 'PENDIENTE'
      WHEN last_due1 IS NOT NULL AND DATE '2026-04-30' > CAST(last_due1 AS DATE) THEN 'ALERTA'
      WHEN last_due1 IS NOT NULL THEN 'PENDIENTE'
      ELSE 'SIN FECHA' END) AS status FROM per_client
