SELECT 'install_orders' AS table_name, source_file, count(*) AS row_count FROM install_orders
  WHERE source_file = (SELECT max(source_file) FROM install_orders) GROUP BY source_file
UNION ALL SELECT 'contract_snapshots', source_file, count(*) FROM contract_snapshots
  WHERE source_file = (SELECT max(source_file) FROM contract_snapshots) GROUP BY source_file
UNION ALL SELECT 'subscriber_snapshots', source_file, count(*) FROM subscriber_snapshots
  WHERE source_file = (SELECT max(source_file) FROM subscriber_snapshots) GROUP BY source_file
