WITH claims AS (
  SELECT project_id, period, item_no, regexp_replace(regexp_replace(coalesce(CAST(id_usuario AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS client_id,
         upper(regexp_replace(coalesce(CAST(serial AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS serial
  FROM {{installation_details}}
),
installed AS (
  SELECT regexp_replace(regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS client_id FROM install_orders
  WHERE source_file = (SELECT max(source_file) FROM install_orders) AND ord IN (SELECT ord FROM {{filter_successful_installs}})
),
owners AS (
  SELECT regexp_replace(regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS contract_id, regexp_replace(regexp_replace(coalesce(CAST(client_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') AS client_id FROM contract_snapshots
  WHERE source_file = (SELECT max(source_file) FROM contract_snapshots)
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(regexp_replace(coalesce(CAST(contract_id AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\.0$', '') ORDER BY ord DESC) = 1
),
devices AS (
  SELECT upper(regexp_replace(coalesce(CAST(serial AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS serial, o.client_id FROM {{device_serial_map}} m LEFT JOIN owners o USING (contract_id)
)
SELECT project_id, period, item_no, client_id, serial, client_id IN (SELECT client_id FROM installed) AS order_found,
       CASE WHEN EXISTS (SELECT 1 FROM devices d WHERE d.serial = c.serial AND d.client_id = c.client_id) THEN 'same'
            WHEN serial IN (SELECT serial FROM devices) THEN 'other' ELSE 'unknown' END AS device,
       count(*) OVER (PARTITION BY serial) AS claims
FROM claims c
