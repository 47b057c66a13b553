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
owed AS (
  SELECT client_id, CAST(balance_value AS DECIMAL(38,8)) AS balance, CAST(coalesce(due2, due1) AS DATE) AS due,
         date_diff('day', CAST(coalesce(due2, due1) AS DATE), DATE '2026-04-30') AS age
  FROM survivors WHERE client_id <> '' AND balance_value <> 0
)
SELECT client_id, CAST(sum(balance) AS DOUBLE) AS total,
       CAST(coalesce(sum(balance) FILTER (WHERE age <= 0), 0) AS DOUBLE) AS not_due,
       CAST(coalesce(sum(balance) FILTER (WHERE age > 0 AND age <= 30), 0) AS DOUBLE) AS days_1_30,
       CAST(coalesce(sum(balance) FILTER (WHERE age > 30 AND age <= 60), 0) AS DOUBLE) AS days_31_60,
       CAST(coalesce(sum(balance) FILTER (WHERE age > 60 AND age <= 90), 0) AS DOUBLE) AS days_61_90,
       CAST(coalesce(sum(balance) FILTER (WHERE age > 90), 0) AS DOUBLE) AS days_over_90,
       CAST(coalesce(sum(balance) FILTER (WHERE due IS NULL), 0) AS DOUBLE) AS undated,
       min(due) FILTER (WHERE balance > 0 AND age > 0) AS oldest_due
FROM owed GROUP BY client_id
